from conferente.functions.identifiers import item_id
from conferente.models.silver import read_invoices
from conferente.plain_sql import render_statement
from conferente.plans import merge
from conferente.schemas import (
    ATTEMPTS,
    DELIVERIES,
    ITEMS,
    INVOICE_KEY,
)
from conferente.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import make_delivery, item, run_sql, write_tables


def test_item_ids_depend_only_on_invoice_key_and_item_number(spark, tmp_path):
    item_keys = [("1", 23), ("12", 3), ("1", None), ("1", 0), ("", None)]
    stored_dir = write_tables(tmp_path / "a", items=[item(*key) for key in item_keys])
    delivered_dir = write_tables(
        tmp_path / "b", deliveries=[make_delivery(1, "1", 0, [{"num_item": 23}, None])]
    )
    stored_ids = {
        row[:2]: row.item_id
        for row in merge.stable_item_ids(spark, stored_dir).collect()
    }
    delivered_ids = {
        row[:2]: row.item_id
        for row in merge.stable_item_ids(spark, delivered_dir).collect()
    }
    assert len(
        {value for value in stored_ids.values() if len(bytes.fromhex(value)) == 16}
    ) == len(item_keys)
    assert delivered_ids == {key: stored_ids[key] for key in [("1", 23), ("1", None)]}


def test_every_merged_item_gets_an_id(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        f"SELECT {INVOICE_KEY}, num_item FROM ({render_statement('replace_items')})",
    )
    assert_same_rows(
        merge.stable_item_ids(spark, awkward_dir).drop("item_id"), expected
    )
