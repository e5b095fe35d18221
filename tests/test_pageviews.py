from dockpulse.plans import pageviews
from dockpulse.sources.tables import PAGE_VIEWS
from tests import fixtures


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_page(spark):
    got = rows(pageviews.top_page(fixtures.views(spark)))
    assert [(r[2], r[3], r[4]) for r in got] == [
        ("wiki_en", "Alpha", 100),
        ("voyage_en", "Delta", 30),
        ("wiki_es", "Alpha", 9),
    ]


def test_last_record_overwrites_across_groups(spark):
    got = rows(pageviews.top_page_last_record(fixtures.views(spark)))
    # per file: Alpha in 'es' is the last Alpha of views_0 and replaces Alpha in 'en'
    assert [(r[2], r[3], r[4]) for r in got] == [
        ("wiki_en", "Beta", 80),
        ("voyage_en", "Delta", 30),
        ("wiki_es", "Alpha", 9),
    ]
    # keyed on the title alone, the largest seq wins whatever the file
    by_title = rows(pageviews.top_page_last_record(fixtures.views(spark), keys=["page"]))
    assert ("wiki", "en", "wiki_en", "Beta", 25) in by_title


def test_per_file_and_wins(spark):
    v = fixtures.views(spark)
    per_file = rows(pageviews.top_page_per_file(v))
    assert [(r[0], r[3], r[4], r[5]) for r in per_file] == [
        ("views_0.txt", "wiki_en", "Alpha", 100),
        ("views_0.txt", "voyage_en", "Delta", 30),
        ("views_0.txt", "wiki_es", "Alpha", 9),
        ("views_1.txt", "wiki_en", "Beta", 80),
        ("views_1.txt", "voyage_en", "Omega", 7),
    ]
    wins = rows(pageviews.top_page_win_counts(v))
    assert sum(w for *_, w in wins) == len(per_file)


def test_null_views_never_win_and_groups_are_exact(spark):
    data = [
        ("wiki", "A", "en", None, "f", 1),
        ("wiki", "B", "en", 0, "f", 2),
        ("wiki", "C", "EN", 5, "f", 3),
        ("wiki", "D", "en ", None, "f", 4),
    ]
    v = spark.createDataFrame(data, PAGE_VIEWS)
    got = rows(pageviews.top_page(v))
    assert got == [("wiki", "EN", "wiki_EN", "C", 5), ("wiki", "en", "wiki_en", "B", 0)]
    counts = rows(pageviews.distinct_pages_per_group(v))
    assert counts == [("wiki", "EN", 1, 1), ("wiki", "en", 2, 2), ("wiki", "en ", 1, 1)]


def test_per_project_ties(spark):
    data = [
        ("wiki", "P", "fr", 10, "f", 1),
        ("wiki", "P", "de", 10, "f", 2),
        ("wiki", "O", "zz", 9, "f", 3),
    ]
    got = rows(pageviews.top_page_per_project(spark.createDataFrame(data, PAGE_VIEWS)))
    assert got == [("wiki", "de", "P", 10)]


def test_top_pages_per_group_keeps_records_whole(spark):
    data = [
        ("wiki", "A", "en", 5, "f", 1),
        ("wiki", "A", "en", 5, "f", 2),
        ("wiki", "B", "en", 7, "f", 3),
        ("wiki", "C", "en", 1, "f", 4),
        ("wiki", "D", "en", None, "f", 5),
        ("news", "Z", "en", 2, "f", 6),
    ]
    got = rows(pageviews.top_pages_per_group(spark.createDataFrame(data, PAGE_VIEWS), 3))
    assert got == [
        ("news", "en", "news_en", 1, "Z", 2),
        ("wiki", "en", "wiki_en", 1, "B", 7),
        ("wiki", "en", "wiki_en", 2, "A", 5),
        ("wiki", "en", "wiki_en", 3, "A", 5),
    ]
