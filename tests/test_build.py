import re
from unittest.mock import patch

from conferente.models.catalog import MODELS
from conferente.plans import build
from conferente.sources.warehouse import clone_warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import header, item, write_tables


def capture_write_plans(spark, data_dir):
    with patch("tests.conftest.assert_scalable") as mock_assert_scalable:
        build.build_models(clone_warehouse(spark, data_dir))
    return "\n".join(
        get_physical_plan(call.args[0]) for call in mock_assert_scalable.mock_calls
    )


def test_build_shuffles_by_invoice_key_only_to_join_items_and_headers(
    spark, tiny_dir, like_a_cluster
):
    assert (
        capture_write_plans(spark, tiny_dir).count("hashpartitioning(chave_acesso") == 2
    )


def test_skewed_invoice_is_aggregated_without_window_functions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(build, "ROWS_PER_TASK", 5_000)
    items = [item("huge", number, id=number) for number in range(20_000)]
    plans = capture_write_plans(
        spark, write_tables(tmp_path, headers=[header("huge")], items=items)
    )
    assert not re.search(r"\bWindow\b", plans)


def test_default_and_skew_handling_builds_produce_same_models(spark, tmp_path):
    tables = make_edge_case_tables(seed=7)
    keys = ("thrice", "no header", None)
    headers = [header(None), *(header("thrice", ambiente=code) for code in "112")]
    items = [
        item(key, number, cfop=cfop, valor_produto=10.0)
        for key in keys
        for number, cfop in enumerate(["5102", "5102", None])
    ]
    tables |= {
        "headers": [*tables["headers"], *headers],
        "items": [*tables["items"], *items],
    }
    data_dir = write_tables(tmp_path, **tables)
    default_models = build.build_models(clone_warehouse(spark, data_dir))
    with patch.object(build, "_has_huge_invoice", return_value=True):
        skew_models = build.build_models(clone_warehouse(spark, data_dir))
    for model in MODELS:
        assert default_models[model.name].dtypes == skew_models[model.name].dtypes
        timestamp_cols = ("processado_em", "atualizado_em")
        assert_same_rows(
            default_models[model.name].drop(*timestamp_cols),
            skew_models[model.name].drop(*timestamp_cols),
        )
