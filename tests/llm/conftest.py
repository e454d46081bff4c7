"""Data directory fixtures for the corpus query tests."""

import pytest

from tests.llm.corpora import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    texts = dict(generate_edge_case_rows())
    benchmark = [
        (1, texts[20][:200]),
        (1, texts[21][-150:]),
        (None, "short, WORDS"),
        (3, None),
    ]
    labels = [
        (7, 0),
        (7, 0),
        (8, 0),
        (20, 1),
        (21, 1),
        (21, 0),
        (22, None),
        (None, 1),
        (10, 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_rows(), benchmark, labels
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(
    scope="module", params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"]
)
def corpus_dir(request):
    return request.getfixturevalue(request.param)
