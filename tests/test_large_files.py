"""Tests that reading files in chunks matches parsing them whole. All files are synthetic."""

import json
import random
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapehouse.operators import assets
from tapehouse.plans import landing
from tapehouse.sources import documents, json_blocks
from tests.odd_tables import make_payload
from tests.support import (
    make_dataframe,
    is_valid_json,
    collect_rows,
    settings,
    collect_sorted_tuples,
)

# String values that could be mistaken for the surrounding JSON syntax.
TRICKY_STRINGS = [
    "",
    "a,b",
    "]},[{",
    '"',
    "\\",
    '\\",',
    ',"features":[',
    "Қ😀,",
    "features",
]


@pytest.fixture
def tiny_blocks(spark, monkeypatch):
    monkeypatch.setattr(json_blocks, "BLOCK_BYTES", 24)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_split_conf):
        yield


def generate_json_value(rng, depth=0):
    kind = rng.randrange(5 if depth < 3 else 3)
    if kind < 3:
        return rng.choice([None, rng.randrange(99), *TRICKY_STRINGS])
    members = [generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return (
        members
        if kind == 3
        else {rng.choice(TRICKY_STRINGS): member for member in members}
    )


def generate_json_array(rng, length_limit=8):
    values = [generate_json_value(rng) for _ in range(rng.randrange(length_limit))]
    return json.dumps(values, indent=rng.choice([None, None, 1]), ensure_ascii=False)


def generate_geojson_layer(rng):
    keys = rng.choices(
        ['"features"', '"f\\u0065atures" ', '"crs"', '"a,features"'], k=3
    )
    values = [
        rng.choice([generate_json_array(rng), json.dumps(generate_json_value(rng))])
        for _ in keys
    ]
    return "{" + ",".join(map(":".join, zip(keys, values))) + "}"


def with_corrupted_variants(rng, text):
    """Return the text and three mutated copies that are likely to be malformed."""
    position = rng.randrange(1, len(text))
    with_insertion = text[:position] + rng.choice(',,,[]{}"') + text[position:]
    return [
        text,
        rng.choice([text[:position], text[:-1]]),
        text[:position] + text[position + 1 :],
        with_insertion,
    ]


def write_files(directory, texts, suffix):
    directory.mkdir(parents=True, exist_ok=True)
    for index, text in enumerate(texts):
        (directory / f"{index}{suffix}").write_text(text)


def test_chunked_layers_match_whole_file_parse(spark, tmp_path, tiny_blocks):
    rng, padding = random.Random(1), " " * 30
    texts = [
        text
        for _ in range(100)
        for text in with_corrupted_variants(rng, generate_geojson_layer(rng))
    ]
    texts += with_corrupted_variants(
        rng, f'{{"features": {json.dumps([TRICKY_STRINGS] * 500)}}}'
    )
    texts += [
        text.replace(",", f"{padding},{padding}")
        for text in (
            *(
                f'{{"features":{array_text}}}'
                for array_text in ("[1,2]", "[1,]", "[,1]", "[1,,2]", "[1],")
            ),
            *(
                f'{{"features":[1,2]}}{suffix}'
                for suffix in (",", ",{}", "\n", '{"a":1,"b":2}')
            ),
            '{,"features":[1]}',
            '[{"features":[1,2],"a":1},2]',
        )
    ]
    write_files(tmp_path, texts, ".geojson")
    (tmp_path / "marked.geojson").write_text('{"features":[1,2]}', encoding="utf-8-sig")

    features_by_layer = defaultdict(list)
    for chunk in collect_rows(documents.map_layers(spark, str(tmp_path))):
        features = json.loads(chunk["body"])["features"]
        features_by_layer[chunk["subject"]] += enumerate(
            features, chunk["first_position"]
        )
    assert features_by_layer["marked"] == [(0, 1), (1, 2)]
    for index, text in enumerate(texts):
        layer = json.loads(text) if is_valid_json(text) else None
        features = layer.get("features") if isinstance(layer, dict) else None
        expected = list(enumerate(features)) if isinstance(features, list) else []
        assert (
            sorted(features_by_layer[str(index)], key=lambda item: item[0]) == expected
        ), text
    assert sum(map(bool, features_by_layer.values())) > 50


def test_chunked_price_files_match_whole_file_parse(spark, tmp_path, tiny_blocks):
    rng = random.Random(2)
    texts = [
        text
        for _ in range(60)
        for text in with_corrupted_variants(rng, generate_json_array(rng))
    ]
    texts += [
        *with_corrupted_variants(rng, json.dumps([TRICKY_STRINGS] * 500)),
        "[1],",
        "[1],[2]",
        "[,]",
        "[",
    ]
    texts += [f" {text}" for text in texts[:40]]
    write_files(tmp_path / "raw/local", texts, ".json")

    bodies_by_file = defaultdict(list)
    for chunk in collect_rows(documents.price_files(spark, str(tmp_path))):
        bodies_by_file[int(Path(chunk["subject"]).stem)].append(chunk["body"])
    for index, text in enumerate(texts):
        if not text.startswith("["):
            lines = [
                line for body in bodies_by_file[index] for line in body[1:].split("\n")
            ]
            assert sorted(lines) == sorted(text.split("\n"))
        elif is_valid_json(text):
            records = [
                record for body in bodies_by_file[index] for record in json.loads(body)
            ]
            assert sorted(map(repr, records)) == sorted(
                map(repr, json.loads(text))
            ), text
        else:
            (excerpt,) = bodies_by_file[index]
            assert excerpt.endswith("…") and text.startswith(excerpt[:-1])


def test_files_and_payloads_produce_same_tables(spark, lake, tmp_path, tiny_blocks):
    bars = [
        {"ticker": "A", "date": f"2026-01-{n:02d}", "close": n} for n in range(1, 30)
    ]
    bars += [{"ticker": "NaN,", "close": float("nan")}, {"close": "5"}, 7]
    files = {"raw/a/0.json": json.dumps(bars), "raw/a/1.json": json.dumps(bars)[:-1]}
    files |= {"raw/a/2.json": "[]", "raw/a/3.json": "\r\n".join(map(json.dumps, bars))}
    points = [{"geometry": {"type": "Point", "coordinates": [n, 0]}} for n in range(30)]
    layer = json.dumps(
        {"bbox": [0, 0, 30, 0], "features": [None, *points], "type": "x"}
    )
    write_files(tmp_path / "drop/raw/a", files.values(), ".json")
    (tmp_path / "drop/rail.geojson").write_text(layer)

    payloads = [make_payload("price_file", text, path) for path, text in files.items()]
    payloads = make_dataframe(
        spark, "raw_payloads", [*payloads, make_payload("geo_layer", layer, "rail")]
    )
    input_dir = str(tmp_path / "drop")
    from_files, from_payloads = (
        collect_sorted_tuples(
            landing.validate_price_files(lake, df).rows.drop("payload_id")
        )
        for df in (documents.price_files(spark, input_dir), payloads)
    )
    assert from_files == from_payloads and len(from_files) == 4
    from_files, from_payloads = (
        collect_sorted_tuples(assets.parse_features(df).drop("payload_id"))
        for df in (documents.map_layers(spark, input_dir), payloads)
    )
    assert from_files == from_payloads and len(from_files) == 31


def test_chunk_size_is_bounded_by_block_size_or_largest_record(
    spark, tmp_path, tiny_blocks
):
    features = [{"n": n} for n in range(2_000)]
    features[700] = {"coordinates": [[1, 2]] * 50}
    (tmp_path / "rail.geojson").write_text(json.dumps({"features": features}))
    chunk_sizes = collect_sorted_tuples(
        documents.map_layers(spark, str(tmp_path)), F.length("body")
    )
    assert chunk_sizes[-2][0] < 100 < 400 < chunk_sizes[-1][0] < 500


def test_directory_without_matching_files_returns_no_rows(spark, tmp_path):
    assert collect_sorted_tuples(documents.map_layers(spark, str(tmp_path))) == []


def test_publishes_layer_larger_than_driver_memory(tmp_path):
    hub = {
        "geometry": {"type": "Point", "coordinates": [1, 2]},
        "notes": ["x" * 2_000] * 10,
    }
    feature = json.dumps(hub)
    with (tmp_path / "rail.geojson").open("w") as layer_file:
        layer_file.write('{"features":[')
        layer_file.writelines(f"{feature}," for _ in range(34_999))
        layer_file.write(f"{feature}]}}")
    assert (tmp_path / "rail.geojson").stat().st_size > 640 * 2**20
    script = (
        "from tapehouse import cli, session;"
        "session.build_session(master='local[3]', settings={'spark.driver.memory': '600m'});"
        f"cli.main(['--data', r'{tmp_path}', 'publish-map', '--files', r'{tmp_path}'])"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert json.loads(stdout) == {
        "assets": 35_000,
        "rail_lines": 0,
        "rail_hubs": 35_000,
    }
