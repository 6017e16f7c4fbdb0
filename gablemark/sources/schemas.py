"""Schemas for all input tables. Timestamps are timezone-naive and monetary amounts are in euros."""

from collections.abc import Sequence

MONEY_TYPE = "decimal(12,2)"

# One row per advert. Both `id` and `ADVERT_KEY` are unique keys.
LISTINGS = {
    "id": "string",
    "source": "string",
    "source_id": "string",
    "url": "string",
    "address": "string",
    "postal_code": "string",
    "city": "string",
    "province": "string",
    "latitude": "decimal(10,8)",
    "longitude": "decimal(11,8)",
    "property_type": "string",
    "listing_type": "string",
    "price": MONEY_TYPE,
    "price_currency": "string",
    "size_m2": "int",
    "plot_size_m2": "int",
    "rooms": "int",
    "bedrooms": "int",
    "bathrooms": "int",
    "build_year": "int",
    "energy_label": "string",
    "has_garden": "boolean",
    "has_balcony": "boolean",
    "has_parking": "boolean",
    "has_elevator": "boolean",
    "listed_date": "timestamp_ntz",
    "sold_date": "timestamp_ntz",
    "scraped_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "raw_data": "string",
}
ADVERT_KEY = ["source", "source_id"]

# Raw advert records from the scrapers. Rows with the same `record_id` are duplicates.
SCRAPED_RECORDS = {
    "record_id": "bigint",
    "source": "string",
    "source_id": "string",
    "url": "string",
    "address": "string",
    "postal_code": "string",
    "city": "string",
    "price": "double",
    "size_m2": "int",
    "rooms": "int",
    "property_type": "string",
    "listing_type": "string",
    "scraped_at": "timestamp_ntz",
    "raw_html": "string",
    "landed_at": "timestamp_ntz",
}

# One row per fetch of a search result page. A crawl paginates through the results for one city and source.
SEARCH_PAGES = {
    "page_id": "bigint",
    "crawl_id": "bigint",
    "source": "string",
    "city": "string",
    "page_no": "int",
    "url": "string",
    "status": "int",
    "html": "string",
    "fetched_at": "timestamp_ntz",
}

# One row per fetch of an advert's detail page.
DETAIL_PAGES = {
    "page_id": "bigint",
    "source": "string",
    "source_id": "string",
    "url": "string",
    "status": "int",
    "html": "string",
    "fetched_at": "timestamp_ntz",
}

# One row per statistics API response.
STAT_RESPONSES = {
    "response_id": "bigint",
    "base_url": "string",
    "dataset_key": "string",
    "dataset_id": "string",
    "endpoint": "string",
    "status": "int",
    "payload": "string",
    "collected_at": "timestamp_ntz",
}

# One JSON report per probe of the statistics API.
PROBE_REPORTS = {
    "report_id": "bigint",
    "report": "string",
    "explored_at": "timestamp_ntz",
}

# Messages from the price topic. Rows with the same `event_id` are duplicates.
PRICE_UPDATES = {
    "event_id": "bigint",
    "property_id": "string",
    "address": "string",
    "new_price": MONEY_TYPE,
    "event_time": "timestamp_ntz",
    "source": "string",
    "received_at": "timestamp_ntz",
}

# Requests for a price estimate. Rows with the same `request_id` are duplicates.
VALUATION_REQUESTS = {
    "request_id": "bigint",
    "address": "string",
    "postal_code": "string",
    "city": "string",
    "size_m2": "int",
    "rooms": "int",
    "bedrooms": "int",
    "bathrooms": "int",
    "build_year": "int",
    "property_type": "string",
    "has_garden": "boolean",
    "has_balcony": "boolean",
    "has_parking": "boolean",
    "room_condition": "string",
    "natural_light_score": "double",
    "requested_at": "timestamp_ntz",
}

# Prediction log for all model versions.
PREDICTIONS = {
    "id": "string",
    "property_id": "string",
    "model_name": "string",
    "model_version": "string",
    "predicted_price": MONEY_TYPE,
    "confidence_lower": MONEY_TYPE,
    "confidence_upper": MONEY_TYPE,
    "prediction_interval": "decimal(4,2)",
    "feature_importance": "string",
    "prediction_date": "timestamp_ntz",
}

# The operations log: one row per task of a run.
TASK_RUNS = {
    "task_id": "bigint",
    "run_id": "bigint",
    "track": "string",
    "command": "string",
    "description": "string",
    "success": "boolean",
    "execution_time": "double",
    "stdout": "string",
    "stderr": "string",
    "finished_at": "timestamp_ntz",
}

# One row per postal area (the first four characters of a postal code). Coordinates refer to the city centre.
POSTAL_AREAS = {
    "area_code": "string",
    "neighborhood": "string",
    "neighborhood_code": "string",
    "city": "string",
    "region_code": "string",
    "province": "string",
    "center_latitude": "double",
    "center_longitude": "double",
}

# The land registry feed: one row per registered sale. `parcel_id` is stable across resales of a property.
SALE_DEEDS = {
    "deed_id": "bigint",
    "parcel_id": "bigint",
    "property_id": "string",
    "postal_code": "string",
    "sale_price": MONEY_TYPE,
    "sale_date": "timestamp_ntz",
    "registered_at": "timestamp_ntz",
}

# Users' saved search filters, which also serve as alert subscriptions.
SAVED_SEARCHES = {
    "search_id": "bigint",
    "user_id": "bigint",
    "city": "string",
    "min_price": "double",
    "max_price": "double",
    "min_size": "int",
    "max_size": "int",
    "property_type": "string",
    "page_limit": "int",
    "page_offset": "int",
    "wants_alerts": "boolean",
}

TABLES = {
    "listings": LISTINGS,
    "scraped_records": SCRAPED_RECORDS,
    "search_pages": SEARCH_PAGES,
    "detail_pages": DETAIL_PAGES,
    "stat_responses": STAT_RESPONSES,
    "probe_reports": PROBE_REPORTS,
    "price_updates": PRICE_UPDATES,
    "valuation_requests": VALUATION_REQUESTS,
    "predictions": PREDICTIONS,
    "sale_deeds": SALE_DEEDS,
    "task_runs": TASK_RUNS,
    "postal_areas": POSTAL_AREAS,
    "saved_searches": SAVED_SEARCHES,
}


def ddl(table: str, columns: Sequence[str] | None = None) -> str:
    """Return the DDL schema string for an input table, optionally limited to `columns`."""
    column_types = TABLES[table]
    return ", ".join(f"{name} {column_types[name]}" for name in columns or column_types)
