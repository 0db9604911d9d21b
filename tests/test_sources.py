"""Reader and writer tests on real files. All test data, valid or corrupt, is synthetic."""

import gzip
import json
import re
from itertools import product

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gradframe.arrow import dataframe_from_rows
from gradframe.jobs.ingest import ingest_raw_files
from gradframe.jobs.vocabulary import merge_vocabulary, init_vocabulary
from gradframe.models.parameters import SavedModel, load_parameters, save_parameters
from gradframe.operators import increments
from gradframe.sources import band_json, idx, labeled_lines, pixel_csv, submissions
from gradframe.sources.contents import read_contents
from gradframe.sources.files import literal_path, read_numbered_lines
from gradframe.sources.snapshots import KeyedTable, SnapshotTable
from gradframe.sources.tables import SCHEMAS, read_table, write_table
from tests.support.frames import assert_rows, get_query_plan, settings, collect_tuples
from tests.support.odd_tables import idx_images, idx_labels


def base_name(column):
    return F.substring_index(column, "/", -1)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["x" * (i % 40) for i in range(3000)]
    (tmp_path / "plain.txt").write_text("\r\n".join(lines), newline="")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"a\n\nb\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    expected = [("plain.txt", *line) for line in enumerate(lines)]
    expected += [("packed.txt.gz", *line) for line in enumerate(["a", "", "b"])]
    assert_rows(numbered_df.select(base_name("path"), "line_no", "line"), expected)


def test_pixel_csv_ingestion_parses_images_and_rejects_invalid_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("label,pixel0,pixel1\n7,0,255\n\n7,1\n1,2,256\n")
    (tmp_path / "in/b.csv").write_text("1,2,3\n0,03,4")
    lines = pixel_csv.read_pixel_lines(spark, f"{tmp_path}/in", "train")
    ingested_df = pixel_csv.ingest_pixel_lines(
        lines, f"{tmp_path}/out", pixel_csv.PixelSchema(n_pixels=2)
    )
    assert_rows(
        ingested_df.drop("file_name", "split"),
        [
            (1, 1, "ok", 7, [0, 255]),
            (3, 2, "bad_width", None, None),
            (4, 3, "bad_value", None, None),
            (1, 4, "ok", 0, [3, 4]),
        ],
    )
    rejected_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .filter("status <> 'ok'")
        .select("line", "status")
    )
    assert_rows(
        rejected_df,
        [("7,1", "bad_width"), ("1,2,256", "bad_value"), ("1,2,3", "bad_header")],
    )


def test_assigning_image_ids_does_not_shuffle_text(spark, monkeypatch):
    monkeypatch.setattr(pixel_csv, "LINES_PER_STRETCH", 16)
    lines = spark.range(900).selectExpr(
        "string(id % 3) file_name",
        "id line_no",
        "string(id % 2) split",
        "repeat('x', id % 7) line",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = pixel_csv.with_image_ids(lines)
    assert "Exchange hashpartitioning" not in get_query_plan(numbered_df)
    for split in "01":
        rows = sorted(
            row for row in collect_tuples(numbered_df) if row[2] == split and row[3]
        )
        assert [row[4] for row in rows] == list(range(1, len(rows) + 1))


@pytest.fixture(params=[1 << 20, 7], ids=["whole", "split"])
def any_split_size(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_read_contents_preserves_bytes(spark, tmp_path, mounted):
    rng = np.random.default_rng(0)
    bom = "\ufeff".encode()
    payloads = [
        b"",
        b"a",
        b"ab",
        b"\n",
        b"\n\n\r",
        bom,
        rng.bytes(900),
        b"word\r" * 300,
    ]
    payloads += [b"x" * size for size in (196, 197, 200, 201, 203, 500)]
    contents = list(map(b"".join, product((b"", bom), payloads, (b"", b"\n"))))
    files = {
        f"{i}{'.gz' * (i % 5 == 0)}": content for i, content in enumerate(contents)
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
        (tmp_path / f"packed-{name}").write_bytes(gzip.compress(content))
    (tmp_path / "cut.gz").write_bytes(gzip.compress(rng.bytes(3 << 20))[:-9])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        chunks, corrupt_df = read_contents(spark, mounted, b"\n\r")
    assert_rows(corrupt_df, [(f"{mounted}/cut.gz",)])
    actual, max_chunk_sizes = {}, {}
    for name, offset, prev_byte, data in sorted(
        collect_tuples(chunks.withColumn("path", base_name("path")))
    ):
        assert (offset, prev_byte) == (
            len(actual.setdefault(name, b"")),
            actual[name][-1:] or None,
        )
        actual[name], max_chunk_sizes[name] = actual[name] + data, max(
            len(data), max_chunk_sizes.get(name, 0)
        )
    assert actual == {
        prefix + name: files[name] for name in files for prefix in ("", "packed-")
    }
    assert max_chunk_sizes[str(contents.index(b"word\r" * 300))] < 250


def test_large_name_file_is_split_with_any_line_ending(
    spark, tmp_path, mounted, either_way
):
    lines = ["", " ", *(f"Name {i}" * (i % 7) for i in range(400)), *[" "] * 900]
    mixed = "\r".join(lines[:200]) + "\r\n".join(lines[200:])
    contents = [line_sep.join(lines) for line_sep in ("\n", "\r\n", "\r")] + [
        mixed,
        f"\ufeff\n{mixed}",
    ]
    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        result_df = labeled_lines.read_lines(spark, mounted)
    assert not re.search("Python|Arrow", get_query_plan(result_df))
    files = spark.createDataFrame(enumerate(contents), "path string, content string")
    expected = collect_tuples(labeled_lines.split_files(files))
    assert_rows(result_df.withColumn("path", base_name("path")), expected)


def test_name_files_preserve_category_and_lines(
    spark, tmp_path, mounted, any_split_size
):
    files = {
        "Old Tarskan.extra.txt": "\n \t Émile \r\n\rAnn \n\n",
        "Vështari+%20[1].txt": "Zoë",
        "Blank.txt": " \n ",
        "Empty.txt": "",
        "Marked.txt": "\ufeff\n  Anna\nBob \x1c",
        "Mark.txt": "\ufeff",
        "ignored.csv": "Bob",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    lines = labeled_lines.read_lines(spark, f"{mounted}/*.txt")
    assert_rows(
        labeled_lines.label_lines(lines).drop("path"),
        [
            (0, "Old Tarskan", "Émile ", "Emile "),
            (1, "Old Tarskan", "", ""),
            (2, "Old Tarskan", "Ann", "Ann"),
            (0, "Vështari+%20[1]", "Zoë", "Zoe"),
            (0, "Blank", "", ""),
            (0, "Empty", "", ""),
            (0, "Mark", "\ufeff", ""),
            (0, "Marked", "\ufeff", ""),
            (1, "Marked", "  Anna", "  Anna"),
            (2, "Marked", "Bob", "Bob"),
        ],
    )


def test_reads_json_lines_and_json_arrays(spark, tmp_path, any_split_size):
    def make_record(scene_id, **fields):
        return {
            "id": scene_id,
            "band_1": [1.5, None],
            "band_2": [2],
            "inc_angle": 39.5,
            **fields,
        }

    records = [
        make_record("a", inc_angle="na", is_iceberg=1),
        make_record("b", band_1="garbled"),
    ]
    (tmp_path / "lines.json").write_text(
        "\n".join(map(json.dumps, records)) + "\n{cut off"
    )
    (tmp_path / "array.json").write_text(
        json.dumps([make_record("c"), make_record("d", band_2=None)])
    )
    (tmp_path / "indented [1].json").write_text(
        json.dumps([make_record("e"), make_record("f")], indent=1)
    )
    (tmp_path / "flawed.json").write_text(
        json.dumps([make_record("g", band_1="garbled"), make_record("h")])
    )
    scenes = band_json.read_band_json(spark, str(tmp_path))
    assert_rows(
        scenes.drop("path"),
        [
            ("a", [1.5, None], [2.0], None, 1),
            *((scene_id, None, [2.0], 39.5, None) for scene_id in "bg"),
            ("d", [1.5, None], None, 39.5, None),
            *((scene_id, [1.5, None], [2.0], 39.5, None) for scene_id in "cefh"),
            (None,) * 5,
        ],
    )
    validated_df = band_json.validate_scenes(scenes.withColumn("split", F.lit("train")))
    rejected_df = band_json.get_invalid_scenes(validated_df)
    reasons = dict(collect_tuples(rejected_df.select("id", "reason")))
    assert [reasons[key] for key in (None, "b", "a")] == [
        "malformed_record",
        "missing_band",
        "wrong_length",
    ]


def test_flat_json_records_are_split_across_tasks_without_shuffle(
    spark, tmp_path, mounted
):
    records = [{"id": f'"{i}}}', "band_1": [i] * 50} for i in range(200)]
    (tmp_path / "array.json").write_text(json.dumps(records))
    (tmp_path / "lines.json").write_text("\r\n".join(map(json.dumps, records)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        scenes = band_json.read_band_json(spark, mounted)
        partition_ids = collect_tuples(
            scenes.filter("path LIKE '%array.json'").select(F.spark_partition_id())
        )
    assert (
        not re.search("Python|Arrow|Exchange", get_query_plan(scenes))
        and len(set(partition_ids)) > 2
    )
    assert_rows(
        scenes.select("id", "band_1"),
        [tuple(record.values()) for record in 2 * records],
    )


def test_json_array_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, mounted, any_split_size
):
    ids = ["}{", '\\"' * 9, "\\" * 9, "é]", '"{"']
    records = [
        {"id": scene_id, "band_1": [1], "nested": {"a": {}}, "band_2": [2]}
        for scene_id in ids
    ]
    text = json.dumps(records, ensure_ascii=False)
    layouts = [
        text,
        text.replace("],", "]\n,"),
        "\ufeff \n" + json.dumps(records, indent=1),
        "[]",
    ]
    for i, layout in enumerate(layouts):
        (tmp_path / f"{i}.json").write_text(layout)
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "unclosed.json").write_text(f'{text[:-1]}, {{"id": "a", "more": {text}')
    scenes = band_json.read_band_json(spark, mounted)
    assert not re.search("Python|Arrow", get_query_plan(scenes))
    expected = [(scene_id, [1.0], [2.0]) for scene_id in ids * 5] + [(None, None, None)]
    assert_rows(scenes.select("id", *band_json.BANDS), expected)


@pytest.mark.parametrize("darkest", [b"\xff", b"\x80"])
def test_single_idx_file_is_read_by_multiple_tasks(spark, tmp_path, mounted, darkest):
    images = idx_images(np.random.default_rng(0), 50).replace(b"\xff", darkest)
    (tmp_path / "a-images").write_bytes(images)
    (tmp_path / "a-labels.gz").write_bytes(gzip.compress(idx_labels(range(50))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        idx_files = idx.read_idx_files(spark, mounted)
    partition_ids = idx_files.pieces.filter("kind = 'images'").select(
        F.spark_partition_id()
    )
    assert len(set(collect_tuples(partition_ids))) > 3
    expected = [(i, i, images[16 + 784 * i :][:784]) for i in range(50)]
    assert_rows(idx.labelled_records(idx_files).drop("shard_id"), expected)


def test_idx_files_are_paired_and_validation_errors_reported(spark, tmp_path):
    rng = np.random.default_rng(0)
    files = {
        "train-images-idx3-ubyte": (idx_images(rng, 2), None),
        "train-labels-idx1-ubyte": (idx_labels([7, 255]), None),
        "a-images.idx": (idx_images(rng, 1), "count_mismatch"),
        "a-labels.idx": (idx_labels([1, 2]), "count_mismatch"),
        "b-images.idx": (idx_images(rng, 1, "<"), "bad_magic"),
        "b-labels.idx": (idx_labels([1]), "unpaired"),
        "c-images.idx": (idx_images(rng, 1)[:-1], "truncated"),
        "c-labels.idx": (b"", "empty"),
        "d-labels.idx": (idx_labels([1]) + b"!", "trailing_bytes"),
        "e-labels.gz": (gzip.compress(idx_labels([1]))[:-1], "damaged_archive"),
        "f-labels.gz": (
            gzip.compress(idx_labels([1]))[:-8] + bytes(8),
            "damaged_archive",
        ),
        "g-labels.gz": (gzip.compress(idx_labels([1])[:-1]), "truncated"),
        "notes": (b"hello", "unknown_kind"),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    idx_files = idx.read_idx_files(spark, str(tmp_path))
    invalid_df = idx.get_invalid_files(idx_files).select(
        base_name("file_name"), "reason"
    )
    assert_rows(
        invalid_df, [(name, reason) for name, (_, reason) in files.items() if reason]
    )
    train_pixels = files["train-images-idx3-ubyte"][0][16:]
    other_pixels = files["a-images.idx"][0][16:]
    assert_rows(
        idx.labelled_records(idx_files).withColumn("shard_id", base_name("shard_id")),
        [
            ("train", 0, 7, train_pixels[:784]),
            ("train", 1, 255, train_pixels[784:]),
            ("a", 0, None, other_pixels),
        ],
    )


def test_ingestion_reports_every_file_and_rerun_overwrites_output(
    spark, tmp_path, mounted
):
    images = idx_images(np.random.default_rng(0), 2)
    band = [1.5] * band_json.BAND_VALUES
    scene = {"id": "a", "band_1": band, "band_2": band, "is_iceberg": 1}
    files = {
        "names [1]/old/Lumvati.txt": "Zoë\n\n12\nWez".encode(),
        "names [1]/Empty.txt": b"",
        "names [1]/Torn.txt.gz": gzip.compress(b"Ann")[:-1],
        "radar/train.json": json.dumps(
            [scene, scene, {**scene, "id": "b", "band_2": []}]
        ).encode(),
        "radar/none.json": b"[]",
        "digits/a-images": images,
        "digits/a-labels": idx_labels([7, 200]),
        "digits/b-labels": idx_labels([1])[:-1],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    output_dir, *input_paths = (
        f"{mounted}/{name}" for name in ("out", "names [1]", "radar/", "digits")
    )
    assert_rows(
        ingest_raw_files(spark, output_dir, *input_paths),
        [
            ("names", "old/Lumvati.txt", 4, 2, 6),
            ("names", "Empty.txt", 1, 0, 0),
            ("names", "Torn.txt.gz", 0, 0, 0),
            ("radar", "train.json", 3, 2, 2),
            ("radar", "none.json", 0, 0, 0),
            ("images", "a-images", 2, 2, sum(images[16:])),
            ("labels", "a-labels", 2, 2, 207),
            ("labels", "b-labels", 0, 0, 0),
        ],
    )

    def read_output(table, *columns):
        return spark.read.parquet(f"{output_dir}/{table}").select(*columns)

    assert_rows(
        read_output("names", "category", "name"),
        [("Lumvati", "Zoe"), ("Lumvati", "Wez")],
    )
    assert_rows(
        read_output("images", "label", "pixels"),
        [(7, images[16:800]), (200, images[800:])],
    )
    reasons = [
        ("0", "blank"),
        ("1", "blank"),
        ("2", "outside_alphabet"),
        (None, "damaged_archive"),
    ]
    reasons += [("b", "wrong_length"), (None, "truncated")]
    assert_rows(read_output("rejected", "record", "reason"), reasons)
    rerun_df = ingest_raw_files(spark, output_dir, radar=f"{mounted}/radar/train.json")
    assert_rows(rerun_df, [("radar", "train.json", 3, 2, 2)])
    assert_rows(read_output("scenes", "id"), [("a",), ("a",)])


@pytest.mark.parametrize("single_file", [False, True])
def test_label_csv_is_sorted_and_overwrites_previous_output(
    spark, tmp_path, single_file
):
    labels = (
        spark.range(1, 401)
        .repartition(5)
        .selectExpr("id AS image_id", "nullif(id % 10, 3) AS label")
    )
    submissions.write_label_csv(labels.union(labels), str(tmp_path / "out"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        submissions.write_label_csv(labels, str(tmp_path / "out"), single_file)
    parts = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("out/*.csv"))
    ]
    assert (len(parts) == 1) == single_file
    assert {part[0] for part in parts} == {"ImageId,Label"}
    expected = [f"{i},{'' if i % 10 == 3 else i % 10}" for i in range(1, 401)]
    assert [line for part in parts for line in part[1:]] == expected


def test_probability_csv_preserves_precision_unless_decimals_is_set(spark, tmp_path):
    rows = [(' a"b,', 1 / 3), ("c", 5e-324)]
    df = spark.createDataFrame(rows, "id string, is_iceberg double")
    assert (
        sorted(
            collect_tuples(submissions.write_probability_csv(df, str(tmp_path / "a")))
        )
        == rows
    )
    rounded_df = submissions.write_probability_csv(df, str(tmp_path / "b"), decimals=3)
    assert sorted(collect_tuples(rounded_df)) == [(' a"b,', 0.333), ("c", 0.0)]


def test_write_table_overwrites_only_on_success_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "odd [name]")
    write_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        write_table(
            spark.range(1).filter(F.assert_true(F.col("id") < 0).isNull()), path
        )
    assert_rows(spark.read.parquet(literal_path(path)), [(0,), (1,)])
    assert_rows(write_table(spark.range(7, 8), path), [(7,)])
    assert_rows(spark.read.parquet(f"{tmp_path}/_replaced/*/*"), [(0,), (1,)])


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    assert_rows(table.read(), [])
    table.write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(0, 9, 1, 3).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert_rows(table.read(), [(0,), (1,)])
    table.write(spark.range(5, 6))
    assert_rows(table.read(), [(5,)])
    assert_rows(table.read(before=1), [(0,), (1,)])


def test_upsert_is_incremental_and_uncommitted_version_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, n int", ["id"])
    table.upsert(spark.range(1_000_000).withColumn("n", F.lit(0)))
    table.upsert(spark.range(7, 1_000_000, 1000).withColumn("n", F.lit(1)))
    versions = sorted(tmp_path.glob("v*"))
    assert [spark.read.parquet(str(path)).count() for path in versions] == [
        1_000_000,
        1000,
    ]
    assert "PushedFilters: [In(id, [" in get_query_plan(
        table.read(near=spark.range(7, 9))
    )
    for keys in (range(7, 9), range(999_000, 1_000_400)):
        matched_df = table.read(near=spark.range(keys.start, keys.stop))
        assert_rows(
            matched_df, [(key, int(key % 1000 == 7)) for key in keys if key < 1_000_000]
        )
    table.upsert(spark.range(8, 1_000_000).withColumn("n", F.lit(-1)), keep="n >= 0")
    assert_rows(table.read(), [(key, int(key == 7)) for key in range(8)])
    max(tmp_path.glob(f"v*/{table.marker}")).unlink()
    assert_rows(table.read().groupBy("n").count(), [(0, 999_000), (1, 1000)])


def test_increments_are_compacted_and_every_version_stays_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "MERGE_FACTOR", 3)
    table = KeyedTable(spark, str(tmp_path), "id bigint, n int", ["id"])
    rng, latest_values, history = np.random.default_rng(0), {}, []
    for size in (30, 4, 4, 4, 0, 4, 4, 4, 60, 4):
        changes = dict(
            zip(rng.permutation(60)[:size].tolist(), rng.integers(-3, 9, size).tolist())
        )
        table.upsert(
            dataframe_from_rows(spark, list(changes.items()), table.schema),
            keep="n >= 0",
        )
        latest_values |= changes
        history.append([row for row in latest_values.items() if row[1] >= 0])
    for version in (3, 4, 7, 8, 9):
        assert_rows(table.read(before=version + 1), history[version])
    manifests = sorted(tmp_path.glob(f"v*/{table.marker}"))
    counts = [len(json.loads(path.read_text())) for path in manifests]
    assert counts == [1, 2, 3, 2, 2, 3, 4, 3, 1, 2]


def test_merge_vocabulary_is_idempotent(spark, tmp_path):
    init_vocabulary(
        spark.createDataFrame([("old", 0)], "token string, token_id bigint"),
        str(tmp_path),
    )
    texts = spark.createDataFrame(
        [(2, "a z"), (1, "z old")], "doc_id bigint, text string"
    )
    for origin in ("first", "second"):
        merged_df = merge_vocabulary(texts, origin, str(tmp_path))
        assert_rows(
            merged_df, [("old", 0, "saved"), ("z", 1, "first"), ("a", 2, "first")]
        )


def test_save_parameters_overwrites_only_the_saved_model(spark, sample_dir, tmp_path):
    weights_df = read_table(spark, sample_dir, "model_weights").filter(
        "model IN ('tagger', 'step_rnn')"
    )
    save_parameters(weights_df, str(tmp_path))
    save_parameters(
        weights_df.filter("model = 'step_rnn' AND layer = 'out'"), str(tmp_path)
    )
    loaded = collect_tuples(
        load_parameters(spark, str(tmp_path)).select(*weights_df.columns)
    )
    assert sorted(loaded) == sorted(
        collect_tuples(weights_df.filter("model = 'tagger' OR layer = 'out'"))
    )


@pytest.mark.parametrize(
    ("units", "fault"),
    [
        ([(0, [1.0]), (2, [1.0])], "missing rows"),
        ([(1, [1.0])], "missing rows"),
        ([(0, [1.0]), (0, [1.0]), (1, [1.0])], "repeated rows"),
        ([(0, [1.0]), (1, [1.0, 2.0])], "uneven widths"),
    ],
)
def test_malformed_layers_are_rejected(spark, tmp_path, units, fault):
    rows = [
        ("m", "out", unit_index, None, weights, None) for unit_index, weights in units
    ]
    weights_df = spark.createDataFrame(rows, SCHEMAS["model_weights"])
    save_parameters(weights_df, str(tmp_path))
    with pytest.raises(ValueError, match=fault):
        load_parameters(spark, str(tmp_path))
    with pytest.raises(ValueError, match=fault):
        SavedModel.load(weights_df, "m")
