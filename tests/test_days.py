"""Tests for the date windows derived from a run day."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartcast.days import ALL_DAYS, ALLOWED_INTERVALS, DayRange, Schedule

intervals = st.sampled_from(ALLOWED_INTERVALS)


def test_default_windows_for_fixed_run_day():
    schedule = Schedule(date(2025, 5, 1))
    assert schedule.training_window == DayRange(date(2025, 1, 1), date(2025, 3, 1))
    assert schedule.prediction_window == DayRange(date(2025, 3, 2), date(2025, 4, 30))
    assert schedule.feature_window == DayRange(date(2025, 3, 1))


@given(st.dates(date(2000, 1, 1), date(2100, 1, 1)), intervals, intervals)
def test_windows_are_contiguous_and_end_before_run_day(
    run_day, training_days, prediction_days
):
    schedule = Schedule(run_day, training_days, prediction_days)
    days = [
        run_day - timedelta(n) for n in range(training_days + prediction_days, 0, -1)
    ]
    assert list(schedule.training_window) == days[:training_days]
    assert list(schedule.prediction_window) == days[training_days:]


@pytest.mark.parametrize("lengths", [(7, 60), (60, 0)])
def test_rejects_unsupported_intervals(lengths):
    with pytest.raises(ValueError, match="interval"):
        Schedule(date(2025, 5, 1), *lengths)


def test_unbounded_range_contains_all_days_but_cannot_be_iterated():
    assert date.min in ALL_DAYS and date.max in ALL_DAYS
    with pytest.raises(ValueError, match="open range"):
        list(ALL_DAYS)
