WITH baskets AS (
    SELECT i_injuries_total > 0 AS injured,
           [item FOR item IN [
               'collision_kind=' || nullif(upper(trim(collision_kind, ' ')), ''),
               'hit_and_run=' || nullif(upper(trim(hit_and_run, ' ')), ''),
               'lighting=' || nullif(upper(trim(lighting, ' ')), ''),
               'num_units=' || nullif(upper(trim(num_units, ' ')), ''),
               'posted_speed_limit=' || nullif(upper(trim(posted_speed_limit, ' ')), ''),
               'weather=' || nullif(upper(trim(weather, ' ')), '')] IF item IS NOT NULL] AS basket
    FROM curated WHERE i_injuries_total >= 0
), subsets AS (
    SELECT injured, list_filter(basket, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS subset
    FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
)
SELECT array_to_string(subset, ';') AS pattern, len(subset)::INT AS items, count(*) AS crash_records,
       count(*) FILTER (injured) AS injury_records,
       injury_records / crash_records / (SELECT nullif(avg(injured::INT), 0) FROM baskets) AS lift
FROM subsets
GROUP BY subset
HAVING crash_records * 200 >= (SELECT count(*) FROM baskets)
