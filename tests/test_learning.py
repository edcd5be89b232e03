"""Tests that the ML models generalize to held-out data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, explode, lit, sequence

from conferente.learning.anomalies import invoice_anomaly_scores
from conferente.learning.chapters import ncm_chapter_classifier
from conferente.learning.matching import product_matching
from conferente.learning.risk import (
    build_invoice_features,
    invoice_risk_model,
    score_invoices,
)
from conferente.learning.segments import supplier_segments
from conferente.plain_sql import render_statement
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.tables import read_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    timestamp_at,
    header,
    item,
    read_rows,
    run_sql,
    write_tables,
)

OLD_TIMESTAMP = timestamp_at(-400_000)
FEATURES = ["log_notas", "log_ticket", "inconsistent_share"]


def test_chapter_classifier_is_accurate_on_held_out_items(spark, small_dir):
    rows = [
        r
        for r in collect_rows(ncm_chapter_classifier(spark, small_dir))
        if r["declared_chapter"]
    ]
    assert len(rows) > 1_000
    assert (
        np.mean([row["predicted_chapter"] == row["declared_chapter"] for row in rows])
        > 0.9
    )


def test_chapter_classifier_predicts_every_description_from_earlier_items_only(
    spark, tmp_path
):
    def make_item(number, description, chapter, loaded_at=timestamp_at()):
        ncm = chapter and chapter + "000000"
        return item(
            "1",
            number,
            id=number,
            descricao_produto=description,
            ncm=ncm,
            carregado_em=loaded_at,
        )

    train_cases = [
        ("Parafuso azul", "73"),
        ("PARAFUSO verde", "73"),
        ("Água azul", "22"),
        ("?", "2"),
    ]
    test_cases = [("AGUA leve", "73"), (None, None), ("", "73"), *[("Mel", "04")] * 5]
    items = [make_item(n, *case, OLD_TIMESTAMP) for n, case in enumerate(train_cases)]
    items += [make_item(n, *case) for n, case in enumerate(test_cases, start=4)]
    assert sorted(
        ncm_chapter_classifier(spark, write_tables(tmp_path, items=items)).collect()
    ) == [
        (3, None, "73", False),
        (4, "73", "22", True),
        (5, None, "73", False),
        (6, "73", "73", False),
        *((number, "04", "73", True) for number in range(7, 12)),
    ]
    no_training_dir = write_tables(tmp_path / "untaught", items=items[4:5])
    assert ncm_chapter_classifier(spark, no_training_dir).collect() == [
        (4, "73", None, False)
    ]


def compute_roc_auc(scored_pdf):
    """Return the ROC AUC of `risk` against the `inconsistent` label, counting ties as half."""
    num_positive = scored_pdf.inconsistent.sum()
    num_negative = (~scored_pdf.inconsistent).sum()
    return (
        scored_pdf.risk.rank()[scored_pdf.inconsistent].mean() - (num_positive + 1) / 2
    ) / num_negative


def test_inconsistent_invoices_get_higher_risk_scores(spark, small_dir):
    scored_pdf = invoice_risk_model(spark, small_dir).toPandas()
    assert compute_roc_auc(scored_pdf) > 0.9
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.inconsistent.mean(), abs=0.03
    )


def test_risk_model_maintains_auc_at_scale(spark, small_dir):
    features_df = build_invoice_features(*read_tables(spark, small_dir, ITEMS, HEADERS))
    replicated_df = features_df.withColumn("copy", explode(sequence(lit(1), lit(400))))
    many_issuers_df = replicated_df.withColumn(
        "emit_cnpj", concat_ws("-", "emit_cnpj", "copy")
    )
    scored_pdf = (
        score_invoices(many_issuers_df, date(2024, 7, 1)).where("copy = 1").toPandas()
    )
    assert compute_roc_auc(scored_pdf) > 0.9


def test_risk_model_does_not_leak_declared_taxes_of_scored_invoices(
    spark, awkward_dir, tmp_path
):
    scored_df = invoice_risk_model(spark, awkward_dir)
    holdout_query = f"""
        SELECT {INVOICE_KEY}, coalesce(nota_tem_inconsistencia, false) AS inconsistent
        FROM ({render_statement("production_invoices")}) WHERE issue_day >= '2024-07-01'"""
    assert_same_rows(scored_df.drop("risk"), run_sql(awkward_dir, holdout_query))
    risks = dict(scored_df.select(INVOICE_KEY, "risk").collect())
    assert all(0 <= risk <= 1 for risk in risks.values())

    overrides = {"icms_valor_declarado": 1e6, "pis_valor_declarado": None}
    items = [
        row | overrides if row[INVOICE_KEY] in risks else row
        for row in read_rows(awkward_dir, ITEMS)
    ]
    modified_dir = write_tables(
        tmp_path, items=items, headers=read_rows(awkward_dir, HEADERS)
    )
    assert (
        dict(
            invoice_risk_model(spark, modified_dir)
            .select(INVOICE_KEY, "risk")
            .collect()
        )
        == risks
    )


def test_segments_are_compact_and_assign_suppliers_to_nearest_centroid(
    spark, small_dir
):
    suppliers_pdf = supplier_segments(spark, small_dir).toPandas()
    points = suppliers_pdf[FEATURES].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(suppliers_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[suppliers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids[None, :]) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == suppliers_pdf.segment) >= 0.98
    assert (
        distances[np.arange(len(points)), suppliers_pdf.segment].sum()
        <= 0.5 * (points**2).sum()
    )


def test_supplier_features_match_sql(spark, awkward_dir):
    expected = run_sql(awkward_dir, render_statement("supplier_features"))
    assert_same_rows(supplier_segments(spark, awkward_dir).drop("segment"), expected)


@pytest.mark.parametrize("amounts", [[5.0] * 3, [5.0, 5.0, 900.0]])
def test_suppliers_with_identical_features_share_a_segment(spark, tmp_path, amounts):
    headers = [header(str(n), emit_cnpj=str(n)) for n in range(3)]
    items = [item(str(n), valor_produto=amount) for n, amount in enumerate(amounts)]
    segments_df = supplier_segments(
        spark, write_tables(tmp_path, headers=headers, items=items)
    )
    assert segments_df.select("segment").distinct().count() == len(set(amounts))


def test_clustering_handles_non_finite_amounts(spark, tmp_path):
    amounts = [5.0, 900.0, math.nan, math.inf]
    headers = [header(str(n), emit_cnpj=str(n)) for n in range(len(amounts))]
    items = [item(str(n), valor_produto=amount) for n, amount in enumerate(amounts)]
    segments_df = supplier_segments(
        spark, write_tables(tmp_path, headers=headers, items=items)
    )
    assert segments_df.where("segment BETWEEN 0 AND 4").count() == len(amounts)


def test_product_matching_has_high_precision_and_recall_against_product_codes(
    spark, small_dir
):
    code_counts = defaultdict(Counter)
    for row in read_rows(small_dir, ITEMS):
        if row["descricao_produto"] and row["codigo_produto"]:
            code_counts[row["descricao_produto"]][row["codigo_produto"]] += 1
    groups = dict(product_matching(spark, small_dir).drop("qtd_itens").collect())
    pairs = [
        (groups[text], counts.most_common(1)[0][0])
        for text, counts in code_counts.items()
    ]
    pair_counts = Counter(pairs)
    for axis in (0, 1):
        cluster_sizes = Counter(pair[axis] for pair in pairs)
        assert (
            np.mean([pair_counts[pair] / cluster_sizes[pair[axis]] for pair in pairs])
            > 0.9
        )


def test_product_matching_groups_variants_and_separates_similar_products(
    spark, tmp_path
):
    products = [
        [
            "Peça Grande A-1",
            "PECA  GRANDE a-1 ",
            "A-1 peça grande",
            "Peça Gra. A-1 LOTE 77",
        ],
        ["Peça Grande A-2", "Peça Grande A-2 Oferta"],
        ["Peça Miúda A-1", "Peça Miúda A-1 lote 5", "Peça Miúda A-1 série 12"],
        ["Motor Série 100", "MOTOR SERIE 100 oferta"],
        ["Motor Série 900"],
        ["Rolo", "Rolo Série 7", "Rolo lote 9"],
        ["Tubo B-1", "Tubo B-1 Oferta", "Tubo B-1" + " Série X9;" * 500],
        ["Tubo B-1" + " Série X9;" * 500 + " C-3"],
        ["Cabo Oferta", "Cabo"],
        [" ", "\n"],
        ["Lote 1"],
        ["Lote 2"],
    ]
    descriptions = [text for variants in products for text in variants]
    items = [
        item("1", n, descricao_produto=text)
        for n, text in enumerate([*descriptions * 2, "", None])
    ]
    expected = [(text, 2, min(variants)) for variants in products for text in variants]
    actual = product_matching(spark, write_tables(tmp_path, items=items)).collect()
    assert sorted(actual) == sorted(expected)


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = Random(6)

    def make_sale(key, issuer="shop", amount=100.0, rate=12.0, ncm="84000000", hour=10):
        item_fields = {
            "valor_produto": amount * rng.uniform(0.8, 1.2),
            "icms_aliquota": rate,
        }
        issued_at = f"2024-12-31T{hour:02d}:00:00-03:00"
        return header(key, emit_cnpj=issuer, data_emissao=issued_at), item(
            key, ncm=ncm, **item_fields
        )

    outliers = {"amount": 1e6, "rate": 4.0, "ncm": "22000000", "hour": 3}
    reasons = ["amount", "rates", "goods", "timing"]
    sales = [make_sale(f"shop {n}") for n in range(60)]
    sales += [make_sale(f"mill {n}", "mill", **outliers) for n in range(60)]
    sales += [
        make_sale(reason, **{field: outliers[field]})
        for reason, field in zip(reasons, outliers)
    ]
    headers, items = zip(*sales)
    scores_df = invoice_anomaly_scores(
        spark, write_tables(tmp_path, headers=headers, items=items)
    )
    top_rows = (
        scores_df.orderBy(scores_df.anomaly_score.desc())
        .select(INVOICE_KEY, "main_reason")
        .head(4)
    )
    assert dict(top_rows) == dict(zip(reasons, reasons))


def test_every_invoice_with_non_null_issuer_gets_finite_anomaly_score(
    spark, awkward_dir
):
    scores = collect_rows(invoice_anomaly_scores(spark, awkward_dir))
    headers = run_sql(awkward_dir, render_statement("production_headers"))
    expected_keys = [
        row[INVOICE_KEY] for row in headers if row["emit_cnpj"] is not None
    ]
    assert sorted(row[INVOICE_KEY] for row in scores) == sorted(expected_keys)
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)
