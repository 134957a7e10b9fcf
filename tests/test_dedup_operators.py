"""Copy numbering and first-delivery checks against brute force on small built rows."""

from collections import Counter

from fennel.operators.split import with_occurrence
from fennel.sources import drops


def _sort_key(t):
    return tuple((v is None, "" if v is None else str(v)) for v in t)


def test_with_occurrence_numbers_every_copy(spark):
    # One row repeated by most of the table, a null-keyed group and a singleton.
    rows = [(1, "a")] * 40 + [(None, "a")] * 5 + [(2, None)] + [(3, "b")] * 2
    df = spark.createDataFrame(rows, "x int, y string").repartition(7)
    got = sorted(((r.x, r.y, r.occ) for r in with_occurrence(df, ["x", "y"], "occ").collect()),
                 key=_sort_key)
    want = sorted(((k[0], k[1], i) for k, c in Counter(rows).items() for i in range(1, c + 1)),
                  key=_sort_key)
    assert got == want


def test_repeated_line_text_keeps_first_delivery(spark):
    cat = spark.createDataFrame([(10,)], "movie_id bigint")
    # Delivered lines made up for the test: one text in three batches (with edge blanks),
    # empty lines, a line of an unknown movie and a line with too few fields.
    lines = [
        (5, 2, " 1::10::4.0::100 "), (3, 1, "1::10::4.0::100"), (9, 3, "1::10::4.0::100"),
        (1, 1, ""), (2, 2, "   "), (4, 1, "2::99::3.0::5"), (6, 2, "2::10::3.0"),
        (7, 3, "3::10::5::7"),
    ]
    raw = spark.createDataFrame(lines, "drop_id bigint, batch_no int, line string")
    valid, quarantine = drops.validate_lines(raw, cat)
    assert sorted((r.drop_id, r.rating) for r in valid.collect()) == [(3, 4.0), (7, 5.0)]
    reasons = {r.drop_id: r.reason for r in quarantine.collect()}
    assert reasons == {5: "repeat", 9: "repeat", 1: "empty", 2: "empty",
                       4: "unknown_movie", 6: "field_count"}
