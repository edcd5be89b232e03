import pytest

from conferente.llm.queries import TOKENIZER_FILENAME
from conferente.llm.subwords import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, write_data_folder


@pytest.fixture(scope="session")
def tokenizer_file():
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session", params=["realistic", "awkward", "empty"])
def corpus(request, tiny_dir, tmp_path_factory):
    """Return a data directory with a realistic, edge-case or empty corpus."""
    if request.param == "realistic":
        return tiny_dir
    rows = make_edge_case_rows() if request.param == "awkward" else []
    return write_data_folder(tmp_path_factory.mktemp(request.param), rows)
