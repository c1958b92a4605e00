"""Schemas for the bronze tables: raw extracts from the company's source systems."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from supplyloom.functions.columns import quoted

TEXT = StringType()
INTEGER = IntegerType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 4)
RATE = DecimalType(9, 4)
FORECAST = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "order_header": _build_schema(
        order_id=TEXT,
        order_timestamp=TIMESTAMP,
        location_id=TEXT,
        customer_id=TEXT,
    ),
    "order_item": _build_schema(
        order_id=TEXT,
        line_number=TEXT,
        product_id=TEXT,
        quantity=QUANTITY,
        promised_delivery_date=TIMESTAMP,
        pricing_date=DATE,
    ),
    "item_master": _build_schema(
        product_id=TEXT,
        product_name=TEXT,
        base_unit_quantity=QUANTITY,
        brand_name=TEXT,
        item_group=TEXT,
        item_hierarchy=TEXT,
        detail_category=TEXT,
        tax_classification=TEXT,
        transport_group=TEXT,
        import_export_group=TEXT,
        country_of_origin=TEXT,
    ),
    "partner_master": _build_schema(
        partner_id=TEXT,
        partner_name=TEXT,
        partner_type=TEXT,
        partner_category=TEXT,
        address=TEXT,
        country=TEXT,
        contact_email=TEXT,
        payment_terms=TEXT,
        credit_limit=MONEY,
        currency=TEXT,
        is_active=TEXT,
        region=TEXT,
        valid_from=DATE,
        valid_to=DATE,
    ),
    "price_condition": _build_schema(
        price_condition_id=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        customer_id=TEXT,
        customer_name=TEXT,
        list_price_ex_tax=MONEY,
        selling_price_ex_tax=MONEY,
        discount_rate=RATE,
        price_type=TEXT,
        minimum_order_quantity=QUANTITY,
        currency=TEXT,
        valid_from=DATE,
        valid_to=DATE,
        remarks=TEXT,
    ),
    "bom_master": _build_schema(
        bom_id=TEXT,
        bom_name=TEXT,
        product_id=TEXT,
        site_id=TEXT,
        production_process_id=TEXT,
        component_product_id=TEXT,
        component_quantity_per=QUANTITY,
        component_quantity_uom=TEXT,
        supplier_id=TEXT,
        is_critical=TEXT,
    ),
    "shipment_item": _build_schema(
        shipment_id=TEXT,
        order_id=TEXT,
        line_number=TEXT,
        product_id=TEXT,
        quantity=QUANTITY,
        carrier_name=TEXT,
        transportation_mode=TEXT,
        planned_ship_date=DATE,
        actual_ship_timestamp=TIMESTAMP,
        expected_ship_date=DATE,
        actual_arrival_timestamp=TIMESTAMP,
        delivery_status=TEXT,
        shipment_timestamp=TIMESTAMP,
        location_id=TEXT,
        customer_id=TEXT,
    ),
    "transport_cost": _build_schema(
        cost_id=TEXT,
        shipment_id=TEXT,
        location_id=TEXT,
        cost_type=TEXT,
        cost_amount=MONEY,
        currency=TEXT,
        billing_date=DATE,
    ),
    "inventory_record": _build_schema(
        product_id=TEXT,
        product_name=TEXT,
        location_id=TEXT,
        record_type=TEXT,
        year_month=TEXT,
        inventory_quantity=QUANTITY,
        inventory_status=TEXT,
        snapshot_date=DATE,
        last_updated_timestamp=TIMESTAMP,
    ),
    "po_item": _build_schema(
        purchase_order_id=TEXT,
        line_number=INTEGER,
        material_id=TEXT,
        material_name=TEXT,
        material_category=TEXT,
        material_type=TEXT,
        product_id=TEXT,
        quantity=QUANTITY,
        unit_price_ex_tax=MONEY,
        line_subtotal_incl_tax=MONEY,
        line_subtotal_ex_tax=MONEY,
        line_tax_amount=MONEY,
        line_tax_rate=RATE,
        line_shipping_fee_incl_tax=MONEY,
        line_discount_incl_tax=MONEY,
        line_total_incl_tax=MONEY,
        reference_price_ex_tax=MONEY,
        purchase_rule=TEXT,
        ship_date=DATE,
        shipping_status=TEXT,
        carrier_tracking_number=TEXT,
        shipped_quantity=QUANTITY,
        carrier_name=TEXT,
        delivery_address=TEXT,
        receiving_status=TEXT,
        received_quantity=QUANTITY,
        received_date=DATE,
        cost_center=TEXT,
        order_date=DATE,
        expected_delivery_date=DATE,
        supplier_id=TEXT,
        supplier_name=TEXT,
        location_id=TEXT,
        currency=TEXT,
        order_status=TEXT,
        order_total_incl_tax=MONEY,
        payment_date=DATE,
    ),
    "payroll": _build_schema(
        payroll_id=TEXT,
        employee_id=TEXT,
        employee_name=TEXT,
        department=TEXT,
        job_position=TEXT,
        payment_period=TEXT,
        base_salary=MONEY,
        overtime_pay=MONEY,
        allowances=MONEY,
        deductions=MONEY,
        net_salary=MONEY,
        payment_date=DATE,
        currency=TEXT,
        employment_type=TEXT,
        cost_center=TEXT,
    ),
    "demand_forecast": _build_schema(
        product_id=TEXT,
        site_id=TEXT,
        mean=FORECAST,
        p10=FORECAST,
        p50=FORECAST,
        p90=FORECAST,
        forecast_week=DATE,
        forecast_start_dttm=DATE,
        forecast_end_dttm=DATE,
        company_id=TEXT,
        region_id=TEXT,
        product_group_id=TEXT,
        snapshot_date=DATE,
    ),
}

# Maps source-system column names to their declared names.
SOURCE_COLUMN_NAMES = {"position": "job_position"}

SHIPMENT_HEADER_COLUMNS = ("shipment_timestamp", "location_id", "customer_id")
PO_HEADER_COLUMNS = (
    "order_date",
    "expected_delivery_date",
    "supplier_id",
    "supplier_name",
    "location_id",
    "currency",
    "order_status",
    "order_total_incl_tax",
    "payment_date",
)


def _select_fields(table: str, *names: str) -> StructType:
    return StructType([SCHEMAS[table][name] for name in names])


def _drop_fields(table: str, *names: str) -> StructType:
    return StructType([field for field in SCHEMAS[table] if field.name not in names])


# Some source systems split four of the bronze tables into two extracts each.
PART_SCHEMAS = {
    "shipment_header": _select_fields(
        "shipment_item", "shipment_id", *SHIPMENT_HEADER_COLUMNS
    ),
    "shipment_line": _drop_fields("shipment_item", *SHIPMENT_HEADER_COLUMNS),
    "po_header": _build_schema(
        purchase_order_id=TEXT,
        purchase_order_number=TEXT,
        order_date=DATE,
        expected_delivery_date=DATE,
        supplier_id=TEXT,
        supplier_name=TEXT,
        account_group=TEXT,
        location_id=TEXT,
        currency=TEXT,
        order_status=TEXT,
        order_total_incl_tax=MONEY,
        payment_date=DATE,
    ),
    "po_line": _drop_fields("po_item", *PO_HEADER_COLUMNS),
    "current_inventory": _drop_fields(
        "inventory_record", "record_type", "year_month", "snapshot_date"
    ),
    "monthly_inventory": _drop_fields(
        "inventory_record", "record_type", "last_updated_timestamp"
    ),
    "trading_partner": SCHEMAS["partner_master"],
    "location_master": _build_schema(
        location_id=TEXT,
        location_name=TEXT,
        location_type=TEXT,
        address=TEXT,
        city=TEXT,
        country=TEXT,
        contact_email=TEXT,
        is_active=TEXT,
        valid_from=DATE,
        valid_to=DATE,
    ),
}

# Settings tables maintained by planners.
SETTING_SCHEMAS = {
    "stock_terms": _build_schema(
        subject_id=TEXT,
        subject_type=TEXT,
        lead_weeks=INTEGER,
        cycle_weeks=INTEGER,
        unit_holding_cost=MONEY,
        unit_shortage_cost=MONEY,
        capacity_units=QUANTITY,
    ),
}

_CONVERTIBLE_TYPES = ((IntegralType, DecimalType), (TimestampType, TimestampNTZType))


def schema_of(table: str) -> StructType:
    """Return the declared schema of a bronze table, split extract or settings table."""
    all_schemas = SCHEMAS | PART_SCHEMAS | SETTING_SCHEMAS
    if table not in all_schemas:
        raise ValueError(
            f"unknown table {table!r}; choose from {', '.join(all_schemas)}"
        )
    return all_schemas[table]


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or any(
        isinstance(actual, types) and isinstance(expected, types)
        for types in _CONVERTIBLE_TYPES
    )


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Validate ``rows`` against a table's schema and return declared columns first, then extras.

    Columns are matched by name. Integral and decimal types are cast to the declared type, as are
    timestamps with a time zone. A missing column or any other type mismatch raises ``SchemaError``.
    """
    expected_schema = schema_of(table)
    if rows.schema == expected_schema:
        return rows
    actual_types = {field.name: field.dataType for field in rows.schema}
    errors, select_exprs = [], []
    for field in expected_schema:
        name, type_name = field.name, field.dataType.simpleString()
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not _is_compatible_type(actual_types[name], field.dataType):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {type_name}"
            )
        type_matches = actual_types.get(name) == field.dataType
        select_exprs.append(
            name if type_matches else f"CAST({name} AS {type_name}) AS {name}"
        )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    extra_columns = [
        quoted(name) for name in rows.columns if name not in expected_schema.names
    ]
    return rows.selectExpr(*select_exprs, *extra_columns)


def declared_columns(rows: DataFrame, table: str) -> DataFrame:
    """Apply ``conform_to_schema`` and drop any undeclared columns."""
    names = schema_of(table).names
    conformed_df = conform_to_schema(rows, table)
    return (
        conformed_df
        if conformed_df.columns == names
        else conformed_df.selectExpr(*names)
    )
