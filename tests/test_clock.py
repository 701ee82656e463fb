from datetime import datetime, timedelta

from playledger.functions.clock import EPOCH, epoch_microseconds, timestamp_ntz_lit


def test_epoch_microseconds_is_exact_across_datetime_range(spark):
    in_daylight_saving_gap = datetime(2026, 3, 8, 2, 30, 0, 1)
    timestamps = [
        datetime.min,
        EPOCH - timedelta(microseconds=1),
        EPOCH,
        in_daylight_saving_gap,
        datetime.max,
    ]
    actual = (
        spark.range(1)
        .select(*(epoch_microseconds(timestamp_ntz_lit(ts)) for ts in timestamps))
        .first()
    )
    assert list(actual) == [
        (ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps
    ]
