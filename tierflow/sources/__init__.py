"""Data sources: the HTTP feed, its JSON pages, and a historical archive of both."""
