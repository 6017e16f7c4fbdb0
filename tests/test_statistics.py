"""Test the jobs that process datasets with unknown schemas. All payloads here, valid or malformed, are synthetic."""

import json
from collections import defaultdict
from uuid import uuid4

from gablemark.plans import statistics
from gablemark.plans.catalog import catalog_keyword_search
from gablemark.plans.regional import regional_statistics_load
from gablemark.storage.table import Warehouse
from tests.support import (
    Tables,
    assert_same_rows,
    index_by_key,
    read_rows,
    stop_before_writing,
    read_stored_table,
    values,
)


def read_reference_records(
    data_dir: str, key_column: str, number=None
) -> dict[str, list[tuple[int, int, dict]]]:
    """Return ordered (response_id, record_no, record) tuples per dataset. `number` parses raw JSON numeric literals."""
    datasets = defaultdict(list)
    for response in sorted(
        read_rows(data_dir, "stat_responses"),
        key=lambda response: response["response_id"],
    ):
        if (
            response[key_column] is None
            or response["endpoint"] != "TypedDataSet"
            or response["status"] != 200
        ):
            continue
        try:
            parsers = {
                "parse_constant": lambda _: None,
                "parse_int": number,
                "parse_float": number,
            }
            entries = list(json.loads(response["payload"], **parsers)["value"])
        except (ValueError, TypeError, KeyError):
            continue
        for record_no, entry in enumerate(entries, 1):
            if isinstance(entry, dict):
                datasets[response[key_column]].append(
                    (response["response_id"], record_no, entry)
                )
    return datasets


def format_cell(value) -> str:
    return (
        ""
        if value is None
        else value.strip(" ") if isinstance(value, str) else json.dumps(value)
    )


def test_wide_union_includes_all_non_empty_cells(spark, data_dir, output):
    datasets = read_reference_records(data_dir, "dataset_key", number=str)
    expected = [
        (response_id, record_no, f"stat_{name}", dataset, format_cell(value))
        for dataset, records in datasets.items()
        for response_id, record_no, record in records
        for name, value in record.items()
        if format_cell(value) not in ("", "nan")
    ]
    assert_same_rows(
        statistics.statistics_wide_union(spark, data_dir, output_dir=output), expected
    )
    assert read_stored_table(spark, output, "statistics/wide").count() == sum(
        map(len, datasets.values())
    )


def test_price_and_region_fields(spark, data_dir):
    fields = defaultdict(list)
    for dataset, records in read_reference_records(
        data_dir, "dataset_id", number=str
    ).items():
        for name, value in (item for *_, record in records for item in record.items()):
            is_price = "prijs" in name.lower() or "price" in name.lower()
            is_region = "regio" in name.lower()
            if is_price or is_region:
                fields[dataset, name, is_price, is_region] += filter(
                    None, [format_cell(value)]
                )
    expected = [
        (*field, len(cell_values), len(set(cell_values)))
        for field, cell_values in fields.items()
    ]
    assert_same_rows(
        statistics.statistics_price_region_fields(spark, data_dir), expected
    )


def test_dataset_profile_matches_reference(spark, data_dir):
    profiles = index_by_key(
        statistics.statistics_dataset_profile(spark, data_dir), "dataset_id"
    )
    datasets = read_reference_records(data_dir, "dataset_id")
    assert profiles.keys() == datasets.keys()
    for dataset, records in datasets.items():
        field_names = sorted({name for *_, record in records for name in record})
        assert profiles[dataset][1:5] == (
            len(records),
            field_names,
            len(field_names),
            records[0][0],
        )
        assert json.loads(profiles[dataset].sample_record) == records[0][2]


def test_samples_are_the_first_three_records(spark, data_dir, output):
    expected = [
        (
            dataset,
            sample_no,
            response_id,
            record_no,
            sum(value is not None for value in record.values()),
            record,
        )
        for dataset, records in read_reference_records(data_dir, "dataset_id").items()
        for sample_no, (response_id, record_no, record) in enumerate(records[:3], 1)
    ]
    samples = statistics.statistics_sample_export(
        spark, data_dir, output_dir=output
    ).collect()
    assert_same_rows(
        [(*sample[:-1], json.loads(sample.record_json)) for sample in samples], expected
    )
    assert read_stored_table(
        spark, output, "exports/statistics_samples", "json"
    ).dropna().count() == len(expected)


def test_wide_union_preserves_source_value_formatting(spark, tables):
    record = r"""{"a": 41.0, "b": 41.50, "c": -1e3, "d": NaN, "e": "NaN", "f": " say \"NaN\", 1 \\",
        "g": {"z":1.10,"y":[2,"3"]}, "h": true, "i": 1, "i": 2, "j": 3, "j": null, "A": "nan", "k.`l": " . "}"""
    tables.add("stat_responses", {"payload": f'{{"value": ["{{}}", {record}]}}'})
    cells_df = statistics.statistics_wide_union(spark, tables.dir)
    assert {
        name.removeprefix("stat_"): text
        for name, text in values(cells_df, "column_name", "cell_value")
    } == {
        "a": "41.0",
        "b": "41.50",
        "c": "-1e3",
        "e": "NaN",
        "f": 'say "NaN", 1 \\',
        "g": '{"z":1.10,"y":[2,"3"]}',
        "h": "true",
        "i": "2",
        "k.`l": ".",
    }
    assert set(values(cells_df, "record_no")) == {2}


def test_malformed_payloads_are_skipped(spark, tables):
    valid = '{"value": [{"RegioS": NaN, "Perioden": "x", "Perioden": "2023KW02", "AantalVerkopen_2": 5.0}]}'
    malformed = [
        valid + " and more",
        valid + valid,
        valid[:-1],
        valid.replace('"', "'"),
        f"[{valid}]",
    ]
    malformed += [
        valid + suffix for suffix in (',"x":1', "}] <html>oops", ",1", "]", ',"x"]')
    ]
    tables.add(
        "stat_responses", *({"payload": payload} for payload in [valid, *malformed])
    )
    (record,) = regional_statistics_load(spark, tables.dir).collect()
    assert (record.region, str(record.period_start), record.transaction_count) == (
        None,
        "2023-04-01",
        None,
    )


def test_large_payload_is_parsed_without_truncation(spark, tables):
    records = [
        {"RegioS": 'x\\"' * 20_000},
        *[{"RegioS": "GM01"}] * 30_000,
        {"RegioS": float("nan"), "Prijs": 1},
    ]
    tables.add("stat_responses", {"payload": json.dumps({"value": records})})
    fields_df = statistics.statistics_price_region_fields(spark, tables.dir)
    assert values(fields_df, "field_name", "value_count") == [
        ("Prijs", 1),
        ("RegioS", 30_001),
    ]


def test_each_dataset_gets_a_typed_table_with_lineage(spark, tables, output):
    records = [
        {
            "ID": 1,
            "share": 1,
            "name": "a ",
            "mixed": 1,
            "flag": True,
            "never": None,
            "source": "own",
            "id": "x",
        },
        {"ID": 2, "share": 0.5, "name": ".", "mixed": "x", "flag": None},
        {"ID": "    .", "share": float("nan")},
    ]
    tables.add(
        "stat_responses",
        {"dataset_key": "../prices", "payload": json.dumps({"value": records})},
        {"dataset_key": "", "payload": '{"value": [{}]}'},
        {
            "dataset_key": "failed",
            "payload": json.dumps({"value": records}),
            "status": 500,
        },
    )
    counts_df = statistics.statistics_collect(spark, tables.dir, output_dir=output)

    assert values(counts_df, "dataset_key", "record_count", "field_count") == [
        ("", 1, 0),
        ("../prices", 3, 8),
    ]
    warehouse = Warehouse(spark, output)
    dataset_df = statistics.dataset_table(warehouse, "../prices").read()
    assert dict(dataset_df.drop(*statistics.LINEAGE_COLUMNS).dtypes) == {
        "ID": "bigint",
        "share": "double",
        "flag": "boolean",
        **dict.fromkeys(["name", "mixed", "never", "source_", "id_"], "string"),
    }
    assert values(dataset_df, "record_no", "ID", "share", "mixed") == [
        (1, 1, 1.0, "1"),
        (2, 2, 0.5, "x"),
        (3, *[None] * 3),
    ]
    assert set(values(dataset_df, "dataset_id", "source")) == {("D1", "official")}
    assert statistics.dataset_table(warehouse, "").read().count() == 1
    assert not statistics.dataset_table(warehouse, "failed").exists()


def test_response_exceeding_column_limit_loads_without_data_loss(spark, tables, output):
    wide_payload = json.dumps(
        {"value": [{f"f{number}": number for number in range(100_001)}]}
    )
    tables.add(
        "stat_responses",
        {"dataset_key": "junk", "payload": wide_payload},
        *[{"payload": '{"value": [{"ID": 1}]}'}] * 2,
    )
    counts_df = statistics.statistics_collect(spark, tables.dir, output_dir=output)
    assert values(counts_df, "dataset_key", "record_count", "field_count") == [
        ("house_prices", 2, 1),
        ("junk", 1, 100_001),
    ]
    dataset_df = statistics.dataset_table(Warehouse(spark, output), "junk").read()
    assert len(dataset_df.first().other_fields) == 100_001 - statistics.MAX_COLUMNS

    assert (
        statistics.statistics_wide_union(spark, tables.dir, output_dir=output).count()
        == 100_003
    )
    assert values(read_stored_table(spark, output, "statistics/wide"), "stat_ID") == [
        None,
        "1",
        "1",
    ]


def test_incremental_loads_append_rows_and_evolve_schema(spark, tmp_path, output):
    def ingest_response(response_id: int, *records: dict):
        batch = Tables(tmp_path / uuid4().hex)
        batch.add(
            "stat_responses",
            {"response_id": response_id, "payload": json.dumps({"value": records})},
        )
        statistics.statistics_wide_union(spark, batch.dir, output_dir=output)
        statistics.statistics_collect(spark, batch.dir, output_dir=output)
        return statistics.dataset_table(Warehouse(spark, output), "house_prices").read()

    first_df = ingest_response(1, {"ID": 1}, {"ID": 2})
    with stop_before_writing("statistics/dataset_house_prices"):
        ingest_response(2, {"ID": 3})
    second_df = ingest_response(
        2, {"ID": "an answer that is stored is not parsed again"}
    )
    assert values(second_df, "ID") == [1, 2, 3] and set(first_df.inputFiles()) < set(
        second_df.inputFiles()
    )
    assert values(ingest_response(3, {"ID": 4.5, "new": True}), "ID", "new") == [
        (1, None),
        (2, None),
        (3, None),
        (4.5, True),
    ]
    assert values(read_stored_table(spark, output, "statistics/wide"), "stat_ID") == [
        "1",
        "2",
        "3",
        "4.5",
    ]


def test_catalog_search_limits_results_in_discovery_order(spark, tables):
    entries = [
        {"name": name}
        for name in ("Woning B", "Fiets", "Woning A", "Woning B", "Woning C")
    ]
    tables.add(
        "stat_responses",
        {"endpoint": "catalog", "payload": json.dumps({"value": entries})},
    )
    matches_df = catalog_keyword_search(spark, tables.dir, limit=2)
    assert values(matches_df, "discovery_no", "dataset_id") == [
        (1, "Woning B"),
        (2, "Woning A"),
    ]
