"""Season settings used by the predefined queries."""

PROJECT = 7
WEATHER_STATION = 1
SEASON_START = "2026-03-01"
# Date range between sensor installation and removal.
FIRST_DAY, LAST_DAY = "2026-03-05", "2026-05-27"
# The week in which the light sensors were undisturbed.
LIGHT_CAMPAIGN = ("2026-05-14 10:00:00", "2026-05-21 12:00:00")
# Date the daily means were first published.
FIRST_PUBLICATION = "2026-05-01"
