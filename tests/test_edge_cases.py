"""Edge cases of parsing, staging, validation and the summary, on small made-up feeds."""

from __future__ import annotations

from roadload.operators import flatten, parse, quality, staging, summary
from roadload.sources.schemas import FEED_SCHEMAS
from tests.conftest import lines_df, sensor, vehicle

DAY = "2031-05-05"
VP = f"raw/vehicle/{DAY}/v.json"
SP = f"raw/sensor/{DAY}/s.json"
TWO_AXLES = [[[500.0, 501.0], [502.0, 503.0]], [[504.0, 505.0], [506.0, 507.0]]]
DIP = [0.01, -0.05]


def staged_and_valid(spark, records):
    lines = lines_df(spark, [(VP, i + 1, r) for i, r in enumerate(records)])
    staged = staging.stage_vehicles(lines)
    return staged, quality.validate_vehicles(staged)


def test_parse_flags_lines(spark):
    good = vehicle("A", TWO_AXLES)
    quoted = vehicle("B", TWO_AXLES)
    quoted["weight"]["value"] = "2014.0"
    rows = [
        (VP, 1, good),
        (VP, 2, quoted),
        (VP, 3, "   "),
        (VP, 4, '{"bvrId": "C", "axles": [{"ind'),
        (VP, 5, "null"),
        (VP, 6, "[]"),
        (VP, 7, "{}"),
        (VP, 8, "<?xml version='1.0'?><error/>"),
    ]
    got = {r.line: r for r in parse.parse_vehicle_records(lines_df(spark, rows)).collect()}
    assert got[1].is_record and got[1].well_formed and got[1].n_axles == 2 and got[1].n_temperature_sensors == 2
    assert got[2].is_record and not got[2].well_formed
    assert got[2].weight is None and got[2].bvrId == "B" and got[2].speed == 25.0
    assert [got[i].is_record for i in (3, 4, 5, 6, 8)] == [False] * 5
    assert got[7].is_record and got[7].well_formed and got[7].bvrId is None and got[7].n_axles is None
    assert str(got[1].date) == DAY
    reasons = {
        r.line: r.reason
        for r in parse.quarantine_bad_lines({"vehicle": lines_df(spark, rows)}).collect()
    }
    assert reasons == {2: "type_mismatch", 3: "blank", 4: "malformed", 5: "not_object", 6: "not_object", 8: "malformed"}


def test_blank_and_broken_lines_stage_nothing(spark):
    lines = lines_df(spark, [(VP, 1, ""), (VP, 2, "{not json"), (VP, 3, "[1, 2]")])
    assert staging.stage_vehicles(lines).count() == 0
    assert staging.stage_sensors(lines_df(spark, [(SP, 1, "  "), (SP, 2, '{"bvrId": "x"')])).count() == 0


def test_equal_patch_weights_merge_and_fail(spark):
    rec = vehicle("A", [[[500.0, 500.0], [502.0, 503.0]], [[504.0, 505.0], [506.0, 507.0]]])
    staged, valid = staged_and_valid(spark, [rec])
    assert staged.count() == 7
    assert valid.count() == 0


def test_surplus_and_missing_patches_fail(spark):
    nine = vehicle("A", [[[500.0, 501.0, 509.0], [502.0, 503.0]], [[504.0, 505.0], [506.0, 507.0]]])
    seven = vehicle("B", [[[500.0], [502.0, 503.0]], [[504.0, 505.0], [506.0, 507.0]]])
    ok = vehicle("C", TWO_AXLES)
    _, valid = staged_and_valid(spark, [nine, seven, ok])
    assert {r.bvrId for r in valid.select("bvrId").distinct().collect()} == {"C"}


def test_seven_axle_vehicle_rejected_by_default(spark):
    axles = [[[500.0 + 4 * a, 501.0 + 4 * a], [502.0 + 4 * a, 503.0 + 4 * a]] for a in range(7)]
    staged, valid = staged_and_valid(spark, [vehicle("A", axles)])
    assert staged.count() == 28
    assert valid.count() == 0
    assert quality.validate_vehicles(staged, axle_counts=range(1, 10)).count() == 28


def test_null_id_and_two_axle_counts(spark):
    no_id = vehicle(None, TWO_AXLES)
    first = vehicle("A", TWO_AXLES)
    # Same id re-sent with a wrong axle count: judged separately, and fails.
    second = vehicle("A", [[[600.0, 601.0], [602.0, 603.0]], [[604.0, 605.0], [606.0, 607.0]]], axle_count=3)
    staged, valid = staged_and_valid(spark, [no_id, first, second])
    checks = {(r.bvrId, r.axleCount): r for r in quality.vehicle_completeness(staged).collect()}
    assert checks[("A", 2)].valid_vehicle_record is True
    assert checks[("A", 3)].valid_vehicle_record is False
    assert checks[("A", 3)].expected_records == 12 and checks[("A", 3)].actual_records == 8
    assert (None, 2) not in checks
    assert {(r.bvrId, r.axleCount) for r in valid.select("bvrId", "axleCount").distinct().collect()} == {("A", 2)}


def test_repeated_line_collapses(spark):
    rec = vehicle("A", TWO_AXLES)
    staged, valid = staged_and_valid(spark, [rec, rec])
    assert staged.count() == 8 and valid.count() == 8


def test_missing_temperatures_and_notifications(spark):
    rec = vehicle("A", TWO_AXLES, temps=[])
    lines = lines_df(spark, [(VP, 1, rec)])
    assert staging.stage_vehicles(lines).count() == 0
    kept = staging.stage_vehicles(lines, keep_empty=True).collect()
    assert len(kept) == 8 and all(r.temperatureRecordIds_sn is None for r in kept)
    s_lines = lines_df(spark, [(SP, 1, sensor("A", [[[DIP], [DIP]]], notifications=[]))])
    assert staging.stage_sensors(s_lines).count() == 0
    assert staging.stage_sensors(s_lines, keep_empty=True).count() == 1


def test_wheel_counts_and_empty_waveforms(spark):
    three = sensor("A", [[[DIP], [[0.02, -0.04]], [[0.03, -0.06]]]])
    five = sensor("B", [[[[0.01, -0.03 - a / 100]], [[0.02, -0.031 - a / 100]]] for a in range(5)])
    empty = sensor("C", [[[[]], [[None, None]]]])
    lines = lines_df(spark, [(SP, 1, three), (SP, 2, five), (SP, 3, empty)])
    staged = staging.stage_sensors(lines)
    by = {r.bvrId: [] for r in staged.collect()}
    for r in staged.collect():
        by[r.bvrId].append(r)
    assert {r.num_axles for r in by["A"]} == {3}
    assert {r.num_axles for r in by["B"]} == {2} and len(by["B"]) == 10
    assert all(r.def_pos is None and r.def_neg is None for r in by["C"])
    valid = {r.bvrId for r in quality.validate_sensors(staged).collect()}
    assert valid == {"B"}
    reasons = {(r.bvrId, r.reason) for r in quality.sensor_rejections(staged).collect()}
    assert reasons == {("A", "wheel_count"), ("C", "no_samples")}


def test_channel_is_not_part_of_sensor_key(spark):
    # Equal waveforms on two channels of one serial collapse to the lower channel.
    rec = sensor("A", [[[DIP, DIP], [[0.02, -0.04]]]])
    staged = staging.stage_sensors(lines_df(spark, [(SP, 1, rec)])).collect()
    assert len(staged) == 2
    assert {r.channelNumber for r in staged if r.def_neg == -0.05} == {0}


def test_serial_numbers_keep_leading_zeros(spark):
    rec = sensor("A", [[[DIP], [DIP]]], serial="007")
    staged = staging.stage_sensors(lines_df(spark, [(SP, 1, rec)])).collect()
    assert {r.serialNumber for r in staged} == {"007"}


def test_unmatched_or_speedless_vehicles_leave_summary(spark):
    v = [vehicle("A", TWO_AXLES), vehicle("B", TWO_AXLES, speed=None), vehicle("C", TWO_AXLES)]
    s = [sensor("A", [[[DIP], [DIP]], [[DIP], [DIP]]]), sensor("B", [[[DIP], [DIP]]]), sensor("D", [[[DIP], [DIP]]])]
    _, valid_v = staged_and_valid(spark, v)
    valid_s = quality.validate_sensors(staging.stage_sensors(lines_df(spark, [(SP, i + 1, r) for i, r in enumerate(s)])))
    got = [r.bvrId for r in summary.summarize_vehicles(valid_v, valid_s).collect()]
    assert got == ["A"]


def test_same_id_on_two_days_gives_two_rows(spark):
    rows = [
        ("raw/vehicle/2031-05-05/a.json", 1, vehicle("A", TWO_AXLES)),
        ("raw/vehicle/2031-05-06/b.json", 1, vehicle("A", TWO_AXLES, day="2031-05-06")),
    ]
    srows = [
        ("raw/sensor/2031-05-05/a.json", 1, sensor("A", [[[DIP], [DIP]]])),
        ("raw/sensor/2031-05-06/b.json", 1, sensor("A", [[[DIP], [DIP]]])),
    ]
    valid_v = quality.validate_vehicles(staging.stage_vehicles(lines_df(spark, rows)))
    valid_s = quality.validate_sensors(staging.stage_sensors(lines_df(spark, srows)))
    got = sorted(str(r.date) for r in summary.summarize_vehicles(valid_v, valid_s).collect())
    assert got == ["2031-05-05", "2031-05-06"]


def test_cluster_extrema_skip_null_waveforms(spark):
    rec = sensor("A", [[[[0.01, -0.03], None, [None, -0.07, 0.02]]]])
    rec["vehicleAxles"][0]["wheels"][0]["patchClusters"][0]["deflectionResult"]["cummulativeDeflection"][1]["data"] = None
    rows = staging.stage_sensor_clusters(lines_df(spark, [(SP, 1, rec), (SP, 2, rec)])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.def_pos, r.def_neg, r.n_samples) == (0.02, -0.07, 4)
    assert r.serialNumbers == ["007", "007", "007"] and r.channelNumbers == [0, 1, 2]


def test_waveform_extrema_counts(spark):
    rec = sensor("A", [[[[0.01, None, -0.03], []]]])
    rows = flatten.waveform_extrema(parse.parse_feed(lines_df(spark, [(SP, 1, rec)]), FEED_SCHEMAS["sensor"])).collect()
    assert sorted((r.channel_pos, r.n_samples, r.n_valid, r.def_neg) for r in rows) == [(0, 3, 2, -0.03), (1, 0, 0, None)]


def test_parse_sensor_sizes(spark):
    rec = sensor("A", [[[[0.01, None, -0.03], []], [[0.5]]]])
    rec["vehicleAxles"].append({"wheels": None})
    no_axles = sensor("B", [])
    no_axles["vehicleAxles"] = None
    got = {r.bvrId: r for r in parse.parse_sensor_records(lines_df(spark, [(SP, 1, rec), (SP, 2, no_axles)])).collect()}
    assert (got["A"].n_axles, got["A"].n_waveforms, got["A"].n_samples, got["A"].n_notifications) == (2, 3, 3, 2)
    assert (got["B"].n_axles, got["B"].n_waveforms, got["B"].n_samples) == (None, None, None)


def test_vehicle_record_checks(spark):
    good = vehicle("A", TWO_AXLES)
    bad_gvw = vehicle("B", TWO_AXLES, gross=1.0)
    wrong_count = vehicle("C", TWO_AXLES, axle_count=3)
    three_patches = vehicle("D", [[[500.0, 501.0, 502.0], [502.0, 503.0]], [[504.0, 505.0], [506.0, 507.0]]])
    rec = parse.parse_feed(
        lines_df(spark, [(VP, i + 1, r) for i, r in enumerate([good, bad_gvw, wrong_count, three_patches])]),
        FEED_SCHEMAS["vehicle"],
    )
    got = {r.bvrId: r for r in quality.vehicle_record_checks(rec).collect()}
    assert all(getattr(got["A"], c) for c in ("axle_count_ok", "gvw_ok", "axles_ok", "wheels_ok", "complete", "has_speed", "has_temperatures"))
    assert not got["B"].gvw_ok and got["B"].axles_ok
    assert not got["C"].axle_count_ok
    assert not got["D"].complete and got["D"].wheels_ok


def test_a_line_with_two_objects_is_no_record(spark):
    from roadload.operators import parse

    one = '{"bvrId": "a", "axles": [{"index": 1}, {"index": 2}], "laneId": "} , {"}'
    texts = [one, f" {one}\t", f"{one},{one}", f"{one}, {one}", f"{one} {one}", f"{one}]", f"{one},", f"{one}x", "[1]", f"[{one}]"]
    rows = [(f"raw/vehicle/2031-05-05/a{i}.json", i, x) for i, x in enumerate(texts)]
    found = parse.quarantine_bad_lines({"vehicle": lines_df(spark, rows)}).collect()
    assert sorted(r.line for r in found) == list(range(2, len(texts)))


def test_white_space_around_a_record_does_not_matter_but_other_text_does(spark):
    # Made-up lines: one record in white space, then with text around it that JSON does not allow (form feeds too).
    good = ['{"id": "a"}', ' \t{"id": "a"}', '{"id": "a"} \t\r', ' {"id": "a"} ']
    bad = ['{"id": "a"}\f\v', '{"id": "a"} x', 'x {"id": "a"}', '{"id": "a"}{"id": "b"}', '{"id": "a"},{"id": "b"} ', '[{"id": "a"}]', "}", "{", "", " "]
    lines = lines_df(spark, [("raw/vehicle/2031-05-05/a.json", i + 1, x) for i, x in enumerate([*good, *bad])])
    found = parse.parse_feed(lines, "id STRING").orderBy("line").select("is_record").collect()
    assert [bool(r.is_record) for r in found] == [True] * len(good) + [False] * len(bad)
