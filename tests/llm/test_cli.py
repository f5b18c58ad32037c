"""End-to-end tests of the corpus CLI on a synthetic crawl, with each command reading an earlier command's output."""

from starkiln.llm.cli import main
from starkiln.llm.token_store import TokenStore
from starkiln.llm.warc import Record
from starkiln.sources.scratch import create_small_df
from tests.llm.corpus import reference_token_ids, generate_text

TOKENIZER = "word_bpe_49k.json"


def run(*args):
    assert main(list(map(str, args))) == 0


def test_converts_crawl_to_packed_sequences_and_token_store(spark, tmp_path, word_bpe):
    texts = [generate_text(1, 80), generate_text(2, 80)]
    (tmp_path / "crawl").mkdir()
    with (tmp_path / "crawl" / "pages.warc.gz").open("wb") as archive:
        for index, text in enumerate([*texts, texts[0], "too short"]):
            headers = [
                ("WARC-Type", "response"),
                ("WARC-Target-URI", f"http://www.example.org/{index}"),
            ]
            archive.write(Record(headers, f"<p>{text}".encode()).compressed())

    def collect_sorted(table, expression):
        return sorted(
            row[0]
            for row in spark.read.parquet(str(tmp_path / table))
            .selectExpr(expression)
            .collect()
        )

    run("extract", tmp_path / "crawl", tmp_path / "derived", tmp_path / "pages")
    run("rules", tmp_path / "pages", tmp_path / "clean")
    run("dedup", tmp_path / "clean", tmp_path / "unique")
    run(
        "mix",
        tmp_path / "unique",
        tmp_path / "mixed",
        "--weight",
        "example.org=1",
        "--budget",
        2,
    )
    assert collect_sorted("mixed", "text") == sorted(2 * texts)

    expected_ids = sorted(
        [*token_ids, 1] for token_ids in reference_token_ids(word_bpe, texts)
    )
    run(
        "count", tmp_path / "unique", TOKENIZER, tmp_path / "cache", tmp_path / "counts"
    )
    assert collect_sorted("counts", "n_tokens + 1") == sorted(map(len, expected_ids))
    run(
        "pack",
        tmp_path / "mixed",
        TOKENIZER,
        tmp_path / "packed",
        "--end-id",
        1,
        "--capacity",
        64,
    )
    lengths = collect_sorted("packed", "length(ids) div 4")
    assert max(lengths) <= 64 and sum(lengths) == 2 * sum(map(len, expected_ids))
    run("store", tmp_path / "unique", TOKENIZER, tmp_path / "store", "--end-id", 1)
    store = TokenStore.open(str(tmp_path / "store"))
    assert (
        sorted(
            store.get(doc_id).tolist() for doc_id in collect_sorted("unique", "doc_id")
        )
        == expected_ids
    )


def test_language_and_quality_models_train_on_reference_table(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 60), "en") for doc_id in range(8)] + [
        (8, "123 456", None)
    ]
    docs_df = create_small_df(
        spark, rows, "doc_id bigint, text string, lang string"
    ).coalesce(1)
    docs_df.write.parquet(f"{tmp_path}/docs")
    docs_df.filter("lang = 'en'").write.parquet(f"{tmp_path}/known")
    run("languages", tmp_path / "docs", tmp_path / "known", tmp_path / "kept")
    assert sorted(spark.read.parquet(f"{tmp_path}/kept").collect()) == rows[:-1]
    run("quality", tmp_path / "docs", tmp_path / "known", tmp_path / "scores")
    scores = dict(spark.read.parquet(f"{tmp_path}/scores").collect())
    assert sorted(scores) == list(range(9)) and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_search_returns_top_k_embeddings(spark, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 3.0])]
    create_small_df(spark, rows, "vec_id bigint, embedding array<float>").coalesce(
        1
    ).write.parquet(f"{tmp_path}/rows")
    run(
        "search",
        tmp_path / "rows",
        tmp_path / "rows",
        tmp_path / "best",
        "-k",
        1,
        "--skip-own-id",
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/best").collect()) == [
        (1, 1, 2, 2),
        (2, 1, 3, 3),
        (3, 1, 2, 3),
    ]


def test_reports_missing_table_or_column(spark, tmp_path, capsys):
    spark.range(1).toDF("doc_id").write.parquet(f"{tmp_path}/ids")
    for table, missing_name in (("absent", "absent"), ("ids", "text")):
        assert main(["dedup", f"{tmp_path}/{table}", f"{tmp_path}/out"]) == 1
        assert missing_name in capsys.readouterr().err
