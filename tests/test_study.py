from datetime import datetime, timezone

import pytest

from tests.builders import ts
from turnout import Study


def test_window_is_48_months_when_not_capped_by_now():
    assert Study(ts("2013-01-31"), ts("2017-07-01")).end == ts("2017-01-31")


def test_window_end_is_capped_one_month_before_now_and_keeps_time_of_day():
    assert Study(ts("2014-01-01"), ts("2017-03-31 10:00")).end == ts("2017-02-28 10:00")


def test_event_cutoff_handles_leap_day():
    assert Study(ts("2016-02-29"), ts("2020-01-01")).event_cutoff == ts("2014-02-28")


def test_now_defaults_to_construction_time():
    before = datetime.now()
    study = Study(ts("2013-01-31"))
    assert before <= study.now <= datetime.now()


@pytest.mark.parametrize(
    "start", [None, "2013-01-31", datetime(2013, 1, 31, tzinfo=timezone.utc)]
)
def test_start_must_be_naive_datetime(start):
    with pytest.raises(ValueError, match="start"):
        Study(start)


def test_empty_window_is_rejected():
    with pytest.raises(ValueError, match="empty"):
        Study(ts("2017-06-15"), ts("2017-07-01"))
