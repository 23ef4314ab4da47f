"""Crash record models: injury risk, report type imputation, rates, forecasts and nowcasts."""
