"""Declared schemas of the twelve ERP source relations.

The ERP exposes no DDL, so these types are the contract the mart relies on:
ids are 64-bit, measures are DECIMAL(18,4), volume coefficients (m³ per running
metre) DECIMAL(18,9) and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)
COEF = T.DecimalType(18, 9)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, D, B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "account": _schema(("id", L), ("name", S), ("account_type", S)),
    "code_value": _schema(
        ("id", L), ("kind", S), ("name", S), ("group_id", L), ("group_name", S),
        ("type_id", L), ("alt_name", S),
    ),
    "contract": _schema(
        ("id", L), ("account_id", L), ("account_id_supplier", L), ("user_id_trader", L),
        ("user_id_trader_seller", L), ("payment_condition_id", L),
        ("payment_condition_id_seller", L), ("number", I), ("number_prefix", S),
        ("number_full", S), ("order_number", S), ("sentdate", D), ("archived", B),
        ("direction", S),
    ),
    "contract_goods": _schema(
        ("id", L), ("contract_id", L), ("article_id", L), ("species_id", L), ("grade_id", L),
        ("treatment_id", L), ("cert_id", L), ("row_number", I), ("height", QTY),
        ("width", QTY), ("length_min", QTY), ("length", QTY), ("quality", S),
        ("material_spec", S), ("height2_fixed", QTY), ("width2_fixed", QTY),
        ("height3_fixed", QTY), ("width3_fixed", QTY), ("volume_coef", COEF),
        ("volume2_coef", COEF), ("volume3_coef", COEF), ("status_to_customer", S),
    ),
    "contract_delivery": _schema(
        ("id", L), ("contract_goods_id", L), ("contract_id", L), ("delivery_number", I),
        ("packs", I), ("pieces", I), ("meters", QTY), ("volume", QTY), ("volume2", QTY),
        ("volume3", QTY), ("square_meters", QTY), ("due", D), ("due_seller", D),
        ("production_date", D), ("notification_time", TS), ("mark", S), ("comment", S),
        ("marking_comments", S), ("finished", B), ("archived", B), ("purchase", B),
        ("bundle_size", I), ("price_m3", QTY), ("meter_price", QTY), ("volume_coef", COEF),
        ("volume2_coef", COEF), ("volume3_coef", COEF), ("length_min", QTY), ("length", QTY),
    ),
    "delivery_fill": _schema(
        ("contract_delivery_id", L), ("packs_done", I), ("packs_stock", I),
        ("packs_shipped", I), ("pieces_done", I), ("pieces_stock", I), ("pieces_shipped", I),
        ("meters_done", QTY), ("meters_stock", QTY), ("meters_shipped", QTY),
        ("square_meters_done", QTY), ("square_meters_stock", QTY),
        ("square_meters_shipped", QTY), ("load_meters_shipped", QTY),
    ),
    "goods_invoice": _schema(("contract_goods_id", L), ("invoice_id", L), ("invoice_date", D)),
    "purchase_waybill": _schema(
        ("id", L), ("number", I), ("number_prefix", S), ("number_suffix", S),
        ("number_seller", S), ("sentdate", D), ("arrival_date", D),
    ),
    "product": _schema(
        ("id", L), ("purchase_contract_row_id", L), ("purchase_waybill_id", L),
        ("species_id", L), ("grade_id", L), ("treatment_id", L), ("cert_id", L),
        ("shipment_id", L), ("contract_id", L), ("contract_delivery_id", L),
        ("account_id_stock", L), ("processing_work_id_in", L), ("processing_work_id_out", L),
        ("processing_step_id_made", L), ("processing_step_id_used", L), ("invoice_id", L),
        ("invoice_row_id", L), ("number1", S), ("number2", S), ("comment", S),
        ("height_purchase", QTY), ("width_purchase", QTY), ("bron", B), ("wrote_off", B),
        ("done", B), ("fn", B), ("actual_used", TS), ("wr_created", TS), ("wr_modified", TS),
        ("volume", QTY),
    ),
    "product_piece": _schema(("product_id", L), ("length", QTY), ("volume_purchase", QTY)),
    "processing_work": _schema(
        ("id", L), ("work_status_id", L), ("number", I), ("archived", B), ("finished", B),
        ("description", S), ("wr_created", TS),
    ),
    "product_log": _schema(
        ("id", L), ("product_id", L), ("user_id", L), ("description", S), ("wr_created", TS),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Declared identifier of each source table that has one.
SOURCE_KEYS: dict[str, str] = {
    "account": "id",
    "code_value": "id",
    "contract": "id",
    "contract_goods": "id",
    "contract_delivery": "id",
    "delivery_fill": "contract_delivery_id",
    "purchase_waybill": "id",
    "product": "id",
    "processing_work": "id",
    "product_log": "id",
}
