"""Schemas of the source tables."""

# The fields of a distributor's sales record, in the order in which they are fingerprinted.
TRADE_PAYLOAD = tuple("""
    ship_from_id ship_from_id_type distributor ship_from_parent dc_channel dc_trade_class
    dc_id dc_name dc_address dc_city dc_state dc_zip
    ship_to_id ship_to_id_type ship_to_senior_parent ship_to_junior_parent poc_channel
    poc_trade_class poc_id poc_name poc_address poc_city poc_state poc_zip is_clinic
    business_unit brand strength pack_size dosage package_desc product_code
    transaction_type invoice_number contract_number sale_date qty_units amount_current
    amount_historic
    """.split())

SCHEMAS = {
    "staged_sales": """
        row_id bigint, source_transaction_id string, feed_id bigint, product_id bigint,
        measure_id bigint, transaction_date date, qty decimal(12,4), is_new_patient int,
        is_new_fill int, entity_id bigint, entity_type int, payer_id bigint, program_id bigint,
        is_excluded int, indication string, channel_id bigint, product_key string,
        product_code string, unit_factor decimal(12,4), equivalence_factor decimal(12,4),
        dose_units decimal(12,4), confidence_level string, split_method string,
        loaded_at timestamp_ntz
    """,
    "pack_feed": """
        account_id string, subcategory string, time_period string, product_code string,
        pack_units decimal(12,4), subcategory_code string
    """,
    "indication_feed": """
        outlet_id string, month_id string, product_code string, units decimal(12,4),
        indication string, indication_share decimal(12,4), subcat string, split_method string
    """,
    "weekly_feed": """
        feed_id bigint, transaction_date date, qty decimal(12,4), product_group string,
        outlet_number string, ins_number string, outlet_subcat_code string
    """,
    "outlet_xref": "entity_id bigint, provider_identifier string, feed_id bigint",
    "org_edges": """
        child_id bigint, parent_id bigint, child_type string, override_flag int,
        primary_flag string
    """,
    "entity_master": """
        entity_id bigint, entity_type int, entity_name string, org_type string, parent_id bigint,
        grandparent_id bigint, is_restricted string, customer_id string
    """,
    "trade_history": f"""
        history_id bigint, src_id bigint, {", ".join(f"{name} string" for name in TRADE_PAYLOAD)},
        loaded_at timestamp_ntz
    """,
    "trade_overrides": "src_id bigint, ref_history_id bigint",
    "site_inventory": """
        site string, inv_date string, product_code string, qty_sold string, qty_on_hand string,
        qty_received string, loaded_at timestamp_ntz
    """,
    "status_log": """
        status_id bigint, patient_id bigint, pharmacy string, referral_date date,
        status_date date, status string, sub_status string, record_type string,
        transfer_to string, loaded_at timestamp_ntz
    """,
    "lookups": """
        list_name string, code_id bigint, code string, label string, product_id bigint,
        product_key string, brand string, market string, flag string, factor decimal(12,4),
        date_value date
    """,
}

# The values of entity_type.
PRESCRIBER = 1
ORGANIZATION = 2
