"""Default dates and schedules for queries."""

from datetime import date

from cartcast.days import DayRange, Schedule

NIGHTLY_SCHEDULE = Schedule(run_day=date(2025, 5, 1))
FEATURE_DAYS = NIGHTLY_SCHEDULE.feature_window
LAST_WEEK = DayRange(date(2025, 4, 24), NIGHTLY_SCHEDULE.prediction_day)
INITIAL_LOAD_SCHEDULE = Schedule(run_day=date(2025, 5, 3), prediction_interval=5)
NEXT_RUN_DAYS = DayRange(date(2025, 5, 2), date(2025, 5, 4))
LAST_LOGGED_DAY = date(2025, 5, 31)
RUN_ID = "query"
