"""Tests for decoding, flattening and downloading alerts. All payloads, including malformed ones, are synthetic."""

import json
from datetime import date
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json, to_json

from tests.examples import write_four_week_dataset
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)
from tillmark.operators import alerts
from tillmark.plans.alerts import documents, ingest
from tillmark.sources.csv_files import write_csv
from tillmark.sources.documents import create_export_store, create_live_store
from tillmark.sources.payloads import (
    try_parse_json_object,
    read_literal,
    read_plain_literal,
    to_json_text,
)
from tillmark.sources.workspace import Workspace

WEEK = date(2022, 3, 6)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=12,
)


def parse_payloads(spark, payloads):
    """Parse each payload as a separate document, using its index as the user ID."""
    rows = [
        (str(WEEK), f"{user_id:02d}", payload)
        for user_id, payload in enumerate(payloads)
    ]
    return alerts.parse_documents(make_df(spark, "alert_documents", rows))


def make_payload(*entries):
    return f"{{'notification_count': 1, 'sales_alert': [{', '.join(entries)}]}}"


@given(JSON_VALUES)
def test_python_literal_and_json_decode_to_same_value(value):
    assert to_json_text(repr(value)) == to_json_text(json.dumps(value))
    assert json.loads(to_json_text(repr(value))) == value


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_fast_parser_matches_full_parser_on_accepted_inputs():
    tokens = [
        "'",
        '"',
        "\\",
        "n",
        ",",
        " ",
        "\n",
        "\0",
        "None",
        "true",
        "1",
        "e",
        "-",
        "'a'",
        '"é"',
    ]
    accepted_count = 0
    for sequence in (
        combination
        for length in range(6)
        for combination in product(tokens, repeat=length)
    ):
        text = f"[{''.join(sequence)}]"
        try:
            fast_result = read_plain_literal(text)
        except ValueError:
            continue
        assert repr(fast_result) == repr(read_literal(text)), text
        accepted_count += 1
    assert accepted_count > 3000


def test_payloads_are_classified_as_empty_ok_or_rejected(spark):
    expected = {
        None: "empty",
        "": "empty",
        "{}": "empty",
        make_payload(): "ok",
        make_payload(
            "{}",
            """{'note': "it's f(1)", 1: (2, {3}), 'big': 1e999, 'half': '\\ud800', 'b': b'x'}""",
        ): "ok",
        ' {"sales_alert": [], "notification_count": -2147483648, "more": 1}\n': "ok",
        "{ }": "rejected",
        "[]": "rejected",
        "null": "rejected",
        "[" * 100_000: "rejected",
        make_payload()[:-1]: "rejected",
        make_payload() + " tail": "rejected",
        json.dumps(make_payload()): "rejected",
        **{
            f'{{"notification_count": 1, "sales_alert": []}}{suffix}': "rejected"
            for suffix in (" x", "]", ",0]", ", {}")
        },
        '{"notification_count": "?", "notification_count": 1, "sales_alert": []}': "ok",
        make_payload("(1, 2)"): "rejected",
        make_payload("None"): "rejected",
        make_payload("'{}'"): "rejected",
        make_payload("[{}]"): "rejected",
        make_payload("{'a': set()}"): "rejected",
        make_payload("{'a': true}"): "rejected",
        make_payload("{'a': 1 + 1}"): "rejected",
        '{"notification_count": 1, "sales_alert": [{"a": NaN}]}': "rejected",
        "{'notification_count': 1, 'sales_alert': ({},)}": "rejected",
        "{'notification_count': 1, 'sales_alert': '[]'}": "rejected",
        "{'notification_count': 1, 'Sales_Alert': []}": "rejected",
        **{
            make_payload().replace("1", count): "rejected"
            for count in ("1.0", "'1'", "True", "None", "2147483648")
        },
    }
    statuses = [
        status
        for _, status in collect_sorted_rows(
            parse_payloads(spark, expected).select("user_id", "status")
        )
    ]
    assert dict(zip(expected, statuses)) == expected


def test_payload_is_never_executed(spark, tmp_path):
    marker_file = tmp_path / "trace"
    payload = make_payload(f"{{'a': open({str(marker_file)!r}, 'w')}}")
    assert collect_sorted_rows(
        alerts.rejected_documents(parse_payloads(spark, [payload])), "payload"
    ) == [(payload,)]
    assert not marker_file.exists()


def test_python_udf_is_evaluated_once_per_payload(spark):
    assert (
        get_physical_plan(
            alerts.flatten(parse_payloads(spark, [make_payload()]))
        ).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    ("key", "readable", "unreadable"),
    [
        (
            "sku_id",
            {"-7": -7, "'007'": 7},
            ["7.0", "True", "'-7'", "' 7'", "'7\\n'", "'٧'", str(2**63), f"'{2**63}'"],
        ),
        (
            "deviation_pct",
            {"2": 2.0, "0.30000000000000004": 0.1 + 0.2, "1e300": 1e300},
            ["'2'", "True", "1e999", "9" * 400],
        ),
        (
            "alert_week",
            {"'2020-02-29'": date(2020, 2, 29)},
            ["'2021-02-29'", "'2020-2-9'", "'2020-02-29 '", "20200229"],
        ),
        (
            "sku_id",
            {str(10**16): 10**16},
            ["1e15", "1e16", "-9.223372036854775808e18", "1e19", "(7,)"],
        ),
        (
            "user_id",
            {"' x'": " x", "''": ""},
            ["7", "['x']", "(1, 2)", "b'x'", "1e999", "{'x'}", "1j"],
        ),
        ("notification_count", {"0": 0}, ["'3'", "3.5", str(2**31)]),
    ],
)
def test_alert_fields_override_envelope_and_invalid_values_become_null(
    spark, key, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "None"])
    payload = make_payload(
        *(f"{{'case': {i}, '{key}': {text}}}" for i, text in enumerate(expected))
    )
    flattened = alerts.flatten(parse_payloads(spark, [payload])).selectExpr(
        "INT(get_json_object(record, '$.case'))", key
    )
    assert dict(collect_sorted_rows(flattened)) == dict(enumerate(expected.values()))


def test_alerts_are_deduplicated_by_value_across_formats_and_documents(spark):
    duplicates = [
        "{'sku_id': 1, 'n': [{'a': 5, 'b': 1e16}], 'user_id': '00'}",
        "{'user_id': '00', 'n': [{'b': 10000000000000000, 'a': 5.0}], 'sku_id': 1.0, 'alert_week': '2022-03-06'}",
    ]
    distinct_alerts = [
        "{'sku_id': 2}",
        "{'sku_id': '2'}",
        *(repr({"sku_id": 2, "x": x}) for x in (None, 1, True)),
    ]
    json_payload = '{"sales_alert": [{"n": [{"a": 0.5e1, "b": 1.0E16}], "sku_id": 1}], "notification_count": 1}'
    flattened = alerts.flatten(
        parse_payloads(
            spark,
            [
                json_payload,
                make_payload(*duplicates, *distinct_alerts, *distinct_alerts),
            ],
        )
    )
    assert collect_sorted_rows(flattened, "user_id", "sku_id") == [("00", 1)] + [
        ("01", 2)
    ] * len(distinct_alerts)


def test_non_json_values_preserve_type_and_compare_by_value(spark):
    groups = [
        ["(1, 2)", "(1.0, 2)"],
        ["'(1, 2)'"],
        ["[1, 2]"],
        ["{1, 2}", "{2.0, 1}"],
        ["b'x'"],
        ["\"b'x'\""],
    ]
    groups += [
        ["1e999", "2e999"],
        ["-1e999"],
        ["'inf'"],
        ["1e20", str(10**20)],
        ["'1e+20 Infinity'"],
    ]
    payload = make_payload(*(f"{{'x': {text}}}" for group in groups for text in group))
    assert alerts.flatten(parse_payloads(spark, [payload])).count() == len(groups)


def test_native_json_parsing_matches_python_or_returns_null(spark):
    supported = [
        "1",
        "-0",
        "-0.0",
        "1.50",
        "100.0",
        "0.0001",
        "123456789.123456",
        '"é\\u00e9\\n 1e5"',
        '[{"b": null}]',
    ]
    unsupported = [
        "1e2",
        "0.00001",
        "0.10000000000000001",
        "12345678901234567.0",
        "9" * 40,
    ]
    payloads = [
        f'{{"notification_count": 1, "sales_alert": [{{"x": {text}}}]}}'
        for text in supported + unsupported
    ]
    payloads_df = make_df(
        spark,
        "payload string, rewritten string",
        [(text, to_json_text(text)) for text in payloads],
    )
    parsed_rows = payloads_df.select(
        to_json(try_parse_json_object(col("payload"))), to_json(parse_json("rewritten"))
    ).collect()
    assert [actual for actual, _ in parsed_rows] == [
        expected for _, expected in parsed_rows[: len(supported)]
    ] + [None] * len(unsupported)


def test_export_store_filters_users_before_shuffling_payloads(spark):
    export_df = make_df(
        spark,
        "alert_documents",
        [(str(WEEK), user_id, make_payload()) for user_id in "uuv"],
    )
    actual = create_export_store(export_df)(
        make_df(spark, "user_id string", [("u",)]), [WEEK]
    )
    assert (
        "LeftSemi"
        in get_physical_plan(actual).partition("Exchange hashpartitioning")[2]
    )
    assert_rows(actual, [(str(WEEK), "u", make_payload())])


def test_alerts_support_any_number_of_keys(spark, tmp_path):
    wide_alert = repr({"sku_id": 7} | {f"k{i:05d}": i for i in range(20_500)})
    data_dir = write_tables(
        tmp_path / "in", alert_documents=[(str(WEEK), "u", make_payload(wide_alert))]
    )
    assert_rows(
        documents.alert_flatten(spark, data_dir, out_dir=tmp_path),
        [(WEEK, "u", 1, 7, None)],
    )
    lines = (
        line
        for file in tmp_path.glob("exports/flat_alerts/*/*.csv")
        for line in file.read_text().splitlines()
    )
    header, row = (line.split(",") for line in dict.fromkeys(lines))
    assert (
        len(header) == 20_504
        and dict(zip(header, row, strict=True))["k20499"] == "20499"
    )


def test_csv_documents_are_flattened_to_csv_with_one_column_per_key(spark, tmp_path):
    payloads = [
        make_payload(
            "{'sku_id': 1, 'a.b': 'x,\\n\"y\"'}", "{'top': [{'z': 1, 'a': None}]}"
        ),
        "{'cut",
    ]
    write_csv(
        make_df(spark, "alert_documents", zip([str(WEEK)] * 2, "uv", payloads)),
        str(tmp_path / "in"),
    )
    documents.alert_flatten(
        spark, "unused", out_dir=tmp_path, documents_csv=str(tmp_path / "in")
    )

    workspace = Workspace(spark, tmp_path)
    wide_df = workspace.csv("flat_alerts").read()
    assert wide_df.columns == [*alerts.ENVELOPE_COLUMNS, "a.b", "sku_id", "top"]
    envelope = (str(WEEK), "u", "1")
    assert_rows(
        wide_df,
        [
            (*envelope, 'x,\n"y"', "1", None),
            (*envelope, None, None, '[{"a":null,"z":1}]'),
        ],
    )
    assert_rows(
        workspace.table("flat_alert_rejects").read(), [(str(WEEK), "v", "{'cut")]
    )


@pytest.mark.parametrize(
    ("conflicted", "kept"),
    [([], {1, 2, None}), ([1], {2}), ([None], set())],
    ids=["none", "one", "null"],
)
def test_conflict_drops_all_alerts_for_sku_treating_null_as_wildcard(
    spark, conflicted, kept
):
    rows = [
        (sku, week, deviation)
        for sku in (1, 2, None)
        for week in (WEEK, None)
        for deviation in (5, 5, None)
    ]
    rows += [(sku, None, 6) for sku in conflicted]
    alerts_df = make_df(
        spark, "sku_id long, alert_week date, deviation_pct double", rows
    )
    assert {
        sku
        for (sku,) in collect_sorted_rows(
            alerts.drop_conflicting_alerts(alerts_df), "sku_id"
        )
    } == kept


def test_live_download_raises_on_lookup_failure_and_resumes_on_rerun(spark, tmp_path):
    data_dir = write_four_week_dataset(tmp_path / "in")
    workspace = Workspace(spark, tmp_path / "out")
    stored_payloads = {
        ("u", "2022-12-04"): make_payload("{'sku_id': 3}"),
        ("v", "2021-12-12"): "{'cut",
        ("v", "2022-12-04"): "{}",
    }
    stored_payloads |= {
        ("u", "2022-12-11"): make_payload("{'sku_id': 4}"),
        ("stranger", "2022-12-04"): make_payload("{'sku_id': 5}"),
    }

    def run_ingest(lookup):
        return ingest.alert_ingest(
            spark,
            data_dir,
            out_dir=workspace.path,
            store=create_live_store(lambda: lookup, tasks=2),
        )

    def failing_lookup(user_id, week):
        if week == "2022-06-05":
            raise ConnectionError("the store is down")

    with pytest.raises(Exception, match="the store is down"):
        run_ingest(failing_lookup)
    assert (
        workspace.csv("active_vendor_users").exists()
        and not workspace.csv("alert_documents").exists()
    )

    for lookup in (
        lambda user_id, week: stored_payloads.get((user_id, week)),
        failing_lookup,
    ):
        assert_rows(run_ingest(lookup), [(date(2022, 12, 4), "u", 1, 3, None)])
    assert_rows(
        workspace.table("rejected_documents").read(), [("2021-12-12", "v", "{'cut")]
    )
