import pytest

from linkrank.operators.works import cite_works, works_of_articles


def write_tables(spark, folder, articles, citations):
    spark.createDataFrame(articles, "article_id long, title string").write.parquet(f"{folder}/articles.parquet")
    spark.createDataFrame(citations, "src long, dst long").write.parquet(f"{folder}/citations.parquet")


def plain_key(title):
    """The key by plain Python, for titles of Latin and Greek letters."""
    return "".join(c for c in (title or "").lower() if c.isalnum()).replace("ς", "σ")


def plain_works(articles):
    """Every id's work, by uniting ids until nothing changes."""
    work = {i: i for i, _ in articles}
    changed = True
    while changed:
        changed = False
        for group in {plain_key(t) for _, t in articles} - {""}:
            ids = {i for i, t in articles if plain_key(t) == group}
            least = min(work[i] for i in ids)
            for i in ids:
                changed |= work[i] != least
                work[i] = least
    return work


ARTICLES = [
    (5, "Spread of a virus"), (9, "SPREAD of a  virus."), (9, "On masks"), (12, "on masks!"), (12, "on masks!"),
    (20, "Résumé"), (21, "Resume"), (30, None), (31, None), (32, "..."), (33, ""),
    (40, "ΟΔΟΣ ΜΑΣ"), (41, "οδος μας"), (42, "οδοσμασ"), (50, "Part 1"), (51, "Part 2"),
    *[(i, "Editorial") for i in range(100, 140)],
]
CITATIONS = [(9, 5), (12, 20), (12, 20), (30, 12), (77, 9), (5, 77), (41, 40), (50, 51), *[(i, 12) for i in range(100, 140)], *[(139, i) for i in range(50)]]


def test_articles_are_united_through_chains_of_titles(spark):
    found = works_of_articles(spark.createDataFrame(ARTICLES, "article_id long, title string"), min_hot_rows=3)
    assert sorted(map(tuple, found.collect())) == sorted(plain_works(ARTICLES).items())
    assert works_of_articles(spark.createDataFrame([], "article_id long, title string")).count() == 0


def test_all_citations_are_carried_over(spark):
    works = plain_works(ARTICLES)
    moved = cite_works(
        spark.createDataFrame(CITATIONS, "src long, dst long"),
        spark.createDataFrame(list(works.items()), "article_id long, work_id long"),
        min_hot_rows=3,
    )
    assert sorted(map(tuple, moved.collect())) == sorted((works.get(a, a), works.get(b, b)) for a, b in CITATIONS)
