"""Bronze row builders for tests with hand-calculated expected results."""


def header(order_id, day="2025-01-15", location_id="L", customer_id="A"):
    foreign_keys = dict(location_id=location_id, customer_id=customer_id)
    return dict(foreign_keys, order_id=order_id, order_timestamp=day)


def line(
    order_id,
    quantity=1,
    pricing_date="2025-01-15",
    product_id="P",
    line_number="1",
    **more,
):
    keys = dict(order_id=order_id, line_number=line_number, product_id=product_id)
    return dict(keys, quantity=quantity, pricing_date=pricing_date, **more)


def price(
    amount,
    valid_from="2020-01-01",
    valid_to=None,
    customer_id=None,
    product_id="P",
    **more,
):
    keys = dict(
        price_condition_id=f"PC-{amount}",
        product_id=product_id,
        customer_id=customer_id,
    )
    return dict(
        keys,
        selling_price_ex_tax=amount,
        valid_from=valid_from,
        valid_to=valid_to,
        **more,
    )


def shipped(shipment_id, order_id, quantity=1, product_id="P", line_number="1", **more):
    keys = dict(shipment_id=shipment_id, order_id=order_id, line_number=line_number)
    return dict(keys, product_id=product_id, quantity=quantity, **more)


def purchase(
    order_id, total=0, kind="direct", line_number=1, order_date="2025-01-15", **more
):
    keys = dict(purchase_order_id=order_id, line_number=line_number, material_type=kind)
    return dict(keys, line_total_incl_tax=total, order_date=order_date, **more)


def stock_count(year_month, quantity, product_id="P", location_id="L", **more):
    keys = dict(record_type="month_end", product_id=product_id, location_id=location_id)
    return dict(keys, year_month=year_month, inventory_quantity=quantity, **more)


def update(updated_at, quantity, product_id="P", location_id="L"):
    keys = dict(record_type="current", product_id=product_id, location_id=location_id)
    return dict(keys, last_updated_timestamp=updated_at, inventory_quantity=quantity)


def bom_row(bom_id, parent, component, quantity=1, site_id="S000000", **more):
    keys = dict(
        bom_id=bom_id,
        product_id=parent,
        site_id=site_id,
        component_product_id=component,
    )
    return dict(keys, component_quantity_per=quantity, **more)


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=str)
