import pytest

from ledgersync.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def small_folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write an edge-case corpus with sparse document IDs.

    It contains duplicated edge-case texts, case and whitespace variants of one line,
    near-duplicates and a long text.
    """
    line = generate_text(1, 12)
    text = generate_text(2, 120)
    variants = [line, line.upper(), f" \t{line}\r", f"{line}\n{line}", f" {line}", line]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        line,
        generate_text(3, 3000),
        text,
        text.upper(),
        f"{text} more",
    ]
    texts += [
        f"{generate_text(10 + n, 30)}\n{variant}\n"
        for n, variant in enumerate(variants)
    ]
    rows = [
        ((n - 9) ** 3 * 2**47, text, ["aa", "bb", None][n % 3])
        for n, text in enumerate(texts)
    ]
    labels = {doc_id: [1, 0, None, 1][n % 4] for n, (doc_id, *_) in enumerate(rows)}
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span several tasks, as large ones do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
