from martloom import cli
from martloom.llm import recipe
from martloom.llm.commands import JOBS
from martloom.llm.tokenizing import resolve_tokenizer_path
from tests.building import make_df
from tests.comparing import collect_sorted
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_random_text
from tests.llm.test_quality import LABELS_SCHEMA


def run(spark, command):
    cli.run(
        spark, cli.build_parser("martloom.llm", JOBS, {}).parse_args(command.split())
    )


def test_chained_commands_read_upstream_output(spark, tmp_path):
    raw_path, labels_path, filtered_path, mixed_path, packed_path = (
        str(tmp_path / str(i)) for i in range(5)
    )
    rows = [
        (1, make_random_text(1, 12), "a"),
        (2, make_random_text(2, 12), "b"),
        (3, "too short", "a"),
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(raw_path)
    make_df(spark, LABELS_SCHEMA, [(1, 1, 0)]).write.parquet(labels_path)
    tokenizer_path = resolve_tokenizer_path(recipe.PACKING_TOKENIZER)
    run(
        spark,
        f"filter-quality --documents {raw_path} --labels {labels_path} --output {filtered_path}",
    )
    run(spark, f"mix --documents {filtered_path} --output {mixed_path} --weights a=1")
    run(
        spark,
        f"pack --documents {mixed_path} --output {packed_path} --tokenizer {tokenizer_path} --length 256",
    )
    (sequence,) = spark.read.parquet(packed_path).collect()
    assert (sequence.doc_ids, len(sequence.ids)) == ([1, 1], 4 * 256)


def test_filter_urls_applies_rules_option(spark, tmp_path):
    pages_path = str(tmp_path / "pages")
    output_path = str(tmp_path / "judged")
    urls = [("http://a.example/ads/",), ("http://a.example/news/",)]
    make_df(spark, "url string, html string", urls).write.parquet(pages_path)
    run(
        spark,
        f"filter-urls --pages {pages_path} --output {output_path} --rules example/ads/=block",
    )
    assert collect_sorted(spark.read.parquet(output_path), "path", "verdict") == [
        ("/ads/", "block"),
        ("/news/", "allow"),
    ]
