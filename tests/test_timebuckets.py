"""Times exactly between two Sundays or two New Years go to the later one."""

from datetime import date, datetime, timedelta, timezone

import pytest

from fennel.functions.timebuckets import nearest_new_year, nearest_sunday


@pytest.mark.parametrize("bucket, tie, earlier, later", [
    (nearest_sunday, datetime(2023, 1, 4, 12), date(2023, 1, 1), date(2023, 1, 8)),
    (nearest_sunday, datetime(1969, 12, 31, 12), date(1969, 12, 28), date(1970, 1, 4)),
    (nearest_new_year, datetime(2023, 7, 2, 12), date(2023, 1, 1), date(2024, 1, 1)),
    (nearest_new_year, datetime(2024, 7, 2), date(2024, 1, 1), date(2025, 1, 1)),
])
def test_ties(spark, bucket, tie, earlier, later):
    seconds = [int((tie + timedelta(seconds=s)).replace(tzinfo=timezone.utc).timestamp()) for s in (-1, 0)]
    rows = spark.createDataFrame([(s,) for s in seconds], "s long").orderBy("s")
    assert [r[0] for r in rows.select(bucket(rows.s)).collect()] == [earlier, later]
