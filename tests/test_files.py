"""Reading rating files and wine files. All lines are made up for the tests."""

from fennel.plans import wine as W
from fennel.sources import rating_files, wine


def test_rating_files(spark, tmp_path):
    good = ["1::10::3.5::868245644", " 2::10::4::868245645 ", "1::10::3.5::868245644", "9007199254740993::20::0.5::-5"]
    bad = {"": "empty", "1::10::3.5": "field_count", "x::10::3::1": "bad_user", "1::10::3,5::1": "bad_rating", "1::10::::1": "bad_rating",
           "1::10::7::1": "bad_rating", "1::10::3::12:30": "bad_time", "1::99::3::1": "unknown_movie",
           "99999999999999999999::10::3::1": "bad_user"}
    lines = good + list(bad)
    movies = spark.createDataFrame([(10, "Ten (2010)", "Drama"), (20, "Twenty", "Comedy|War")], "movie_id long, title string, genres string")
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "one.dat").write_text("\n".join(lines[::2]) + "\n")
    (tmp_path / "a b" / "two.dat").write_text("\r\n".join(lines[1::2]) + "\r\n")
    found, aside = rating_files.import_files(spark, str(tmp_path / "a b"), movies)
    assert found.columns == ["user_id", "movie_id", "rating", "rated_at", "title", "genres"]
    first = (1, 10, 3.5, 868245644, "Ten (2010)", "Drama")
    assert sorted(map(tuple, found.collect())) == sorted(
        [first, first, (2, 10, 4.0, 868245645, "Ten (2010)", "Drama"), (9007199254740993, 20, 0.5, -5, "Twenty", "Comedy|War")])
    assert {r["line"]: r["reason"] for r in aside.collect()} == bad and aside.count() == len(bad)


def test_wine_files_with_columns_in_any_order(spark, folder, tmp_path):
    """The same wines as from the stored tables, though the files of one colour differ in their columns' order."""
    tables = {}
    for colour in ("red", "white"):
        rows = spark.read.parquet(f"{folder}/{colour}_samples.parquet").toPandas().astype(object)
        rows = rows.where(rows.notna(), None)
        (tmp_path / colour).mkdir()
        for i, names in enumerate((list(rows.columns), list(rows.columns)[::-1])):
            part = rows.iloc[i::2][names]
            text = [";".join(f'"{n.replace("_", " ")}"' for n in names)]
            text += [";".join("" if v is None else repr(v) for v in r) for r in part.itertuples(index=False)]
            (tmp_path / colour / f"part{i}.csv").write_text("\n".join(text) + "\n")
        tables[colour] = wine.read_files(spark, str(tmp_path / colour))
    found, want = wine.unify(tables), W.load_wine_samples(spark, folder)
    assert found.columns == want.columns and found.count() == want.count() > 0
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_wine_file_without_rows(spark, tmp_path):
    (tmp_path / "none.csv").write_text("Quality;alcohol\n")
    (tmp_path / "one.csv").write_text('alcohol;"quality";colour\n9.5;6;red\n')
    assert [(r["alcohol"], r["quality"], r["ph"]) for r in wine.read_files(spark, str(tmp_path)).collect()] == [(9.5, 6, None)]
