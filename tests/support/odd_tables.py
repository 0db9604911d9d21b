"""Small edge-case versions of the standard tables. All rows, valid or corrupt, are synthetic."""

from __future__ import annotations

import shutil
import struct
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gradframe.arrow import arrow_schema
from gradframe.sources.tables import SCHEMAS


def at(minutes):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def pixel_line(rng, *leading, first=None):
    pixels = [
        str(value) for value in rng.integers(0, 256, 784) * (rng.random(784) < 0.3)
    ]
    return ",".join(
        [*map(str, leading), pixels[0] if first is None else first, *pixels[1:]]
    )


def digit_lines(rng):
    header = "label," + ",".join(f"pixel{i}" for i in range(784))
    edge_case_fields = [
        "0000000000000255",
        "256",
        "+1",
        " 1",
        "-0",
        "1.0",
        "",
        "\u0663",
        "9" * 20,
        "1\n",
        "\r",
    ]
    train = [pixel_line(rng, i % 10) for i in range(12)]
    train += [pixel_line(rng, 3, first=field) for field in edge_case_fields]
    train += [
        pixel_line(rng, 10),
        pixel_line(rng, "07"),
        pixel_line(rng),
        train[0] + ",",
        train[0],
    ]
    train += [
        pixel_line(rng, "00", first="000"),
        pixel_line(rng, 1, first=str(2**32 + 1)),
    ]
    train += [train[2] + ",," + "9" * 20, train[2] + "," + "9" * 20, train[2] + "],[1"]
    train += [header, "", " ", ",", train[1] + "\n"]
    return [
        *(("b é.csv", i, "train", line) for i, line in enumerate([header, *train])),
        ("a.csv", 0, "train", pixel_line(rng, 1)),
        ("a.csv", -4, "train", pixel_line(rng, 1)),
        ("a.csv", 5_000_000_000, "train", pixel_line(rng, 2)),
        ("a.csv", 7, "test", pixel_line(rng)),
        ("_t/\U0001f600.csv", 1, "test", pixel_line(rng)),
        ("_t/\uffee.csv", 2, "test", pixel_line(rng, 5)),
        ("_t/\uffee.csv", 3, "test", ",".join(["0"] * 784)),
        ("", 1, "", pixel_line(rng)),
    ]


def idx_images(rng, count, order=">"):
    return struct.pack(f"{order}4i", 2051, count, 28, 28) + rng.bytes(784 * count)


def idx_labels(labels):
    return struct.pack(">2i", 2049, len(labels)) + bytes(labels)


def idx_files(rng):
    shards = {
        -1: (idx_images(rng, 12), idx_labels([*range(10), 200, 0])),
        2: (idx_images(rng, 2), idx_labels([1, 2, 3])),
        3: (idx_images(rng, 2)[:-1], idx_labels([1, 2])),
        4: (idx_images(rng, 1) + b"x", None),
        5: (idx_images(rng, 1, "<"), b""),
        6: (idx_images(rng, 0), idx_labels([])),
        7: (idx_images(rng, 1), idx_labels([4]) + b"x"),
        8: (struct.pack(">4i", 2051, -1, 28, 28), b"\0\0\x08"),
        9: (struct.pack(">4i", 2051, 1, 14, 56) + bytes(784), idx_labels([4])),
    }
    rows = [
        (f"{shard}-{kind}", shard, kind, content)
        for shard, contents in shards.items()
        for kind, content in zip(("images", "labels"), contents)
    ]
    return [
        *rows,
        ("lone", 10, "images", idx_images(rng, 3)),
        ("note", 10, "notes", b"?"),
    ]


def radar_scenes(rng):
    def band(*prefix):
        return [*prefix, *rng.normal(-20, 3, 5625 - len(prefix)).round(4).tolist()]

    angles = ["35.5", "na", None, "007.50", "-3", "1e3", "", "0.00001"]
    rows = [
        (f"s{i}", "train", band(), band(), angle, i % 2)
        for i, angle in enumerate(angles)
    ]
    return [
        *rows,
        rows[0],
        ("constant", "train", [-20.0] * 5625, [0.0] * 5625, "40.", None),
        ("two", "train", band(), band(), "40\n", 2),
        (' quote", comma', "test", band(), band(), "41", 1),
        ("other", "", band(), band(), "41", 0),
        *(
            (f"bad{i}", "train", band(x), band(), "1", 1)
            for i, x in enumerate([None, nan, inf])
        ),
        ("low", "test", band(), band(-inf), "1", None),
        ("null", "train", None, band(), "1", 0),
        ("short", "train", band()[1:], [], "1", 0),
    ]


def name_files(rng):
    return [
        (
            "d/Old Tarskan.txt",
            "\u00a0\n Ślusàrski\r\n\r\nO'Ne\u0301a\u0300l\rAnn\n\nAnn \x85",
        ),
        ("d/Old Tarskan.extra.txt", "\ufeff\nGroß-Łódź9\nΞα\n-\nA"),
        (
            "d/Old Tarskan/Lumvati.txt",
            "Mi\u2028lk\n" + "ab" * 400 + "\n\u212a\u037e\ufb01",
        ),
        ("d/Vështari.tar.gz", "\n".join("Ves" + "a" * i for i in range(9))),
        ("d/Ve\u0308shtari.txt", "Decomposed"),
        ("_d/.hidden//a+b %41 [x]*{y}:z/Lumvati", "Wipi\n \nWez"),
        ("/Lumvati.txt", "Root"),
        ("lumvati", "lower"),
        ("d/.txt", "Nameless"),
        ("d/Empty.txt", ""),
        ("d/Empty.blank.txt", " \n\t\u3000"),
        ("d/Null.txt", None),
    ]


def name_requests(rng):
    names = [
        "Jones",
        "",
        " ",
        "123",
        "A",
        "Ślusàrski",
        "S\u0301lusa\u0300rski",
        "Jean-Luc",
    ]
    names += ["\U0001f600a\n", "ab" * 300]
    rows = [(i, at(i), name, None, None) for i, name in enumerate(names)]
    prompts = [("Lumvati", "AA-z"), ("Old Tarskan", "\U0001f600é 9Q"), ("lumvati", "A")]
    prompts += [
        (None, "A"),
        ("Lumvati", ""),
        ("Lumvati", None),
        ("Empty", "B"),
        ("Brunthic", "B"),
    ]
    rows += [(100 + i, at(0), None, *prompt) for i, prompt in enumerate(prompts)]
    return [*rows, *rows[::3], (-5, at(0), "Both", "Lumvati", "B")]


TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one two",
    "a b c",
    "a b c d",
    "a b c d e",
    " Na na\tna\n\nse. \u00a0 a\u00a0b \U0001f600 e\u0301 é \uffee Zz ",
    "a b c d e",
    "x\x00y \x1c \x85 " + " ".join(f"w{i % 7}" for i in range(200)),
]


def labelled_sentences(rng):
    labels = ["MELUAN", "DORVIC", None, "É", "meluan"]
    splits = ["train", "test", "train", "other"]
    return [
        (
            50 - 3 * i,
            splits[i % 4],
            text and f"{text} t{i // 3}" if i > 10 else text,
            labels[i % 5],
        )
        for i, text in enumerate(TEXTS * 3)
    ]


def passages(rng):
    return [(5 - i, text) for i, text in enumerate(TEXTS)]


def documents(rng):
    rows = [(i, text, ["en", "de", None][i % 3]) for i, text in enumerate(TEXTS * 2)]
    return [*rows, (-1, None, "mute"), (-2, "all", "")]


def tagged_sentences(rng):
    pairs = [
        (["A", "moth", "found", "that", "lamp"], ["DET", "NN", "V", "DET", "NN"]),
        (["dog", "", "a b"], ["NN", "V", "NN"]),
        (["lo"] * 300, ["DET"] * 300),
        (["ate"], ["V"]),
        (["new", "dog"], None),
        (None, None),
        (None, ["V"]),
        ([], []),
        (["dog", None], ["NN", "V"]),
        (["dog", "ran"], ["NN"]),
        (["dog"], ["NN", "V"]),
        (["dog"], []),
        (["cat", "ran"], ["NN", None]),
        (["cat", "ran"], ["nn", "V"]),
    ]
    return [(20 - i, *pair) for i, pair in enumerate([*pairs, pairs[0]])]


def sequence_steps(rng):
    def random_features():
        return rng.normal(size=3).round(3).tolist()

    rows = [
        (7, 3 * step - 30, at(step), random_features(), np.sin(step))
        for step in range(700)
    ]
    rows += [
        (1, 60, at(5), random_features(), None),
        (2, 1, at(9), random_features(), nan),
        (2, 1, at(3), None, 1.0),
        (2, 1, at(9), random_features(), 2.0),
        (2, 0, at(600), random_features(), inf),
        (2, 49, at(11), [1e6, -1e6, 0.0], 0.5),
        (2, 50, at(12), [-0.0, 0.0, 0.0], 0.5),
        (7, 31, at(650), random_features(), 0.0),
        (3, 0, at(1), random_features(), 0.0),
        *(
            (4, 0, at(1), bad, 0.0)
            for bad in ([], [1.0, 2.0], [1.0] * 4, [1.0, None, 2.0])
        ),
        *((3, 1, at(2), [1.0, 2.0, bad], 0.0) for bad in (nan, inf, -inf)),
    ]
    rows = [(i, *row) for i, row in enumerate(rows)]
    return [*rows, *rows[::50], *rows[-8:]]


def class_scores(rng):
    rows = []
    for run, (task, k) in enumerate(
        [("digit", 10), ("radar", 2), ("name", 18), ("other", 3)]
    ):
        valid = [rng.normal(size=k).tolist() for _ in range(6)]
        valid += [
            [0.0] * k,
            [-0.0] + [0.0] * (k - 1),
            [1000.0] * k,
            [1000.0] + [-1e4] * (k - 1),
        ]
        invalid = [None, [], [1.0], [1.0] * (k + 1)]
        invalid += [[1.0] * (k - 1) + [bad] for bad in (None, nan, inf, -inf)]
        rows += [(run, task, i % 2, scores) for i, scores in enumerate(valid + invalid)]
        rows += [(run, task, label, valid[0]) for label in (None, -1, k, 2**32, k - 1)]
    rows.append((9, "digit", None, None))
    rows = [
        (100 - i, run, task, at(i), *rest) for i, (run, task, *rest) in enumerate(rows)
    ]
    return [*rows, *rows[::4]]


def training_log(rng):
    rows = [
        (1, i // 700, i, 1700, rng.random(), i * 2.518, 1, i % 3) for i in range(2100)
    ]
    rows += [
        (1, 0, 100, 1700, 9.0, 4000.0, None, 1),
        (1, 5, 600, 1700, None, nan, 1, None),
        (1, 1, 1200, 1700, nan, -0.5, 1, 1),
        (1, 1, 1200, 1700, 2.0, inf, 1, 1),
        (2, 0, -50, 7, inf, None, 0, 0),
        (2, 0, 50, 0, -inf, -0.0, 0, 0),
        (2, 1, 100, -3, 1e300, 59.999, 0, 0),
    ]
    rows = [(i, *row, at(i)) for i, row in enumerate(rows)]
    return [*rows, *rows[::100]]


def embeddings(rng):
    vectors = [rng.normal(0, 0.1, 64).tolist() for _ in range(8)] + [
        [1e6] * 64,
        [-1e6] * 64,
    ]
    vectors += [None, [], [0.0] * 63, *([0.0] * 63 + [bad] for bad in (None, nan, inf))]
    return [(i, vector, [3, -7, None][i % 3]) for i, vector in enumerate(vectors)]


def lineitem(rng):
    return [(1, 1, "A", 1.0, 0.1, None, nan), (1, None, None, 2.0, 1e9, 0.0, 0.5)]


BUILDERS = [
    class_scores,
    digit_lines,
    documents,
    embeddings,
    idx_files,
    labelled_sentences,
    lineitem,
    name_files,
    name_requests,
    passages,
    radar_scenes,
    sequence_steps,
    tagged_sentences,
    training_log,
]


def write_rows(rows, table, path):
    schema = arrow_schema(SCHEMAS[table])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(output_dir, weights_dir):
    for builder in BUILDERS:
        rows = builder(np.random.default_rng(1))
        write_rows(rows, builder.__name__, output_dir / f"{builder.__name__}.parquet")
    shutil.copyfile(
        f"{weights_dir}/model_weights.parquet", output_dir / "model_weights.parquet"
    )
