"""Test that executor loss and task retries do not affect results. All texts are synthetic."""

import pytest

from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    random_words,
    collect_sorted_tuples,
)
from tests.test_executor_loss import simulate_executor_loss
from wardline import session
from wardline.llm.fuzzy_lines import drop_repeated_lines
from wardline.llm.jaccard import similarity_groups
from wardline.llm.pieces import tokenizer_path
from wardline.llm.queries import BYTE_TOKENIZER
from wardline.llm.repeated_passages import drop_repeated_passages
from wardline.llm.shared_files import SharedFolder
from wardline.llm.token_shards import write_token_shards
from wardline.llm.warc import write_archives

WORDS = random_words(1, 400)
TEXTS = [
    " ".join(words)
    for words in (WORDS, [*WORDS[:-1], "end"], replace_random_words(WORDS, 1, 400))
]


@pytest.mark.parametrize(
    ("operator", "column", "expected"),
    [
        (drop_repeated_lines, "n_removed", [0, 1, 0]),
        (drop_repeated_passages, "n_removed", [0, 399, 0]),
        (similarity_groups, "component_id", [0, 0, 2]),
    ],
)
def test_recovers_from_executor_loss_after_each_materialization(
    spark, monkeypatch, operator, column, expected
):
    original_materialize = session.materialize

    def materialize_with_executor_loss(*args):
        materialized_df = original_materialize(*args)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(session, "materialize", materialize_with_executor_loss)
    assert collect_sorted_tuples(
        operator(make_documents_df(spark, TEXTS)), "doc_id", column
    ) == list(enumerate(expected))


def test_rerun_tasks_write_identical_files(spark, tmp_path):
    docs_df = make_documents_df(spark, TEXTS * 5)
    outputs = []
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "'http://a.example/' AS url", "text AS html"
    )
    for run_dir in (tmp_path / "first", tmp_path / "second"):
        write_archives(pages_df, f"{run_dir}/archives")
        write_token_shards(
            docs_df, f"{run_dir}/tokens", tokenizer_path(BYTE_TOKENIZER), 2
        )
        outputs.append(
            {path.name: path.read_bytes() for path in run_dir.glob("*/[pt]*")}
        )
    assert outputs[0] and outputs[0] == outputs[1]


def test_failed_write_leaves_no_file_at_target_path(spark, tmp_path):
    folder = SharedFolder.new(spark, tmp_path)
    with pytest.raises(OSError, match="lost"), folder.created("half") as file:
        file.write(b"some")
        raise OSError("lost")
    assert not (tmp_path / "half").exists()
