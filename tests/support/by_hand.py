"""Row-by-row reference implementations of the tables and models, independent of the library."""

from __future__ import annotations

import math
import re
import string
import struct
import unicodedata
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tests.support.frames import read_stored_rows

LETTERS = string.ascii_letters + " .,;'"
GENERATOR_LETTERS = LETTERS + "-"
TAGS = ["DET", "NN", "V"]


def words(text):
    return [word for word in re.split("[ \t-\r]", text or "") if word]


def normalize_to_alphabet(text, alphabet=LETTERS):
    return "".join(
        char for char in unicodedata.normalize("NFD", text) if char in alphabet
    )


def is_finite_vector(values, length=None):
    has_valid_length = bool(values) and length in (None, len(values))
    return has_valid_length and all(
        value is not None and math.isfinite(value) for value in values
    )


def distinct(data_dir, table, key):
    return list({row[key]: row for row in read_stored_rows(data_dir, table)}.values())


def entropy(counts):
    probs = np.array([n for n in counts if n]) / sum(counts)
    return -(probs * np.log(probs)).sum()


def log_softmax(scores):
    shifted = np.asarray(scores) - np.max(scores)
    return shifted - np.log(np.exp(shifted).sum())


def best(scores):
    """Return the highest-scoring class and its softmax probability."""
    return int(np.argmax(scores)), math.exp(log_softmax(scores).max())


def agreement(pairs):
    return np.mean(
        [actual == predicted for actual, predicted in pairs if actual is not None]
    )


def confusion_matrix(pairs, classes):
    counts = Counter(pairs)
    totals = Counter(actual for actual, _ in pairs)
    return [
        (a, p, counts[a, p], counts[a, p] / totals[a] if totals[a] else None)
        for a in classes
        for p in classes
    ]


def names(data_dir, alphabet=LETTERS):
    """Yield (path, line number, category, name) for each non-empty normalized name."""
    for file in read_stored_rows(data_dir, "name_files"):
        category = file["path"].split("/")[-1].split(".")[0]
        for line_no, line in enumerate(
            re.split("\r\n|\n|\r", (file["content"] or "").strip())
        ):
            if name := normalize_to_alphabet(line, alphabet):
                yield file["path"], line_no, category, name


def prompts(data_dir, categories):
    for request in distinct(data_dir, "name_requests", "request_id"):
        for pos, letter in enumerate(request["start_letters"] or ""):
            if request["category"] in categories and letter in GENERATOR_LETTERS:
                yield request["request_id"], pos, request["category"], letter


def digit_images(data_dir):
    """Yield (file name, line number, split, label, pixels) for each valid CSV line."""
    for row in read_stored_rows(data_dir, "digit_lines"):
        if row["line_no"] > 0 and re.fullmatch("[0-9]+(,[0-9]+)*", row["line"]):
            fields = [int(field) for field in row["line"].split(",")]
            label = fields.pop(0) if row["split"] == "train" else None
            if len(fields) == 784 and max(fields) <= 255 and (label or 0) <= 9:
                yield row["file_name"], row["line_no"], row["split"], label, np.array(
                    fields
                )


def idx_images(data_dir):
    """Yield (shard ID, record number, pixels) for each image in the valid IDX files."""
    for file in read_stored_rows(data_dir, "idx_files"):
        content = file["content"] or b""
        count = (len(content) - 16) // 784
        header = struct.pack(">4i", 2051, count, 28, 28)
        if (
            file["kind"] == "images"
            and content[:16] == header
            and len(content) == 16 + 784 * count
        ):
            for i, image in enumerate(
                np.frombuffer(content[16:], np.uint8).reshape(-1, 784)
            ):
                yield file["shard_id"], i, image


def scenes(data_dir):
    rows = distinct(data_dir, "radar_scenes", "id")
    return [
        row
        for row in rows
        if is_finite_vector(row["band_1"], 5625)
        and is_finite_vector(row["band_2"], 5625)
    ]


def readings_by_arrival(data_dir):
    rows = [
        row
        for row in distinct(data_dir, "sequence_steps", "reading_id")
        if is_finite_vector(row["x"], 3)
    ]
    return sorted(rows, key=lambda row: (row["arrived_at"], row["reading_id"]))


def sequences(data_dir):
    """Return each sequence's earliest valid reading per step, ordered by step."""
    steps_by_seq = defaultdict(dict)
    for row in readings_by_arrival(data_dir):
        steps_by_seq[row["seq_id"]].setdefault(row["step"], row)
    return {
        seq_id: [rows[step] for step in sorted(rows)]
        for seq_id, rows in steps_by_seq.items()
    }


def is_trainable(sentence):
    tokens = sentence["tokens"]
    tags = sentence["tags"] or []
    return (
        bool(tokens)
        and None not in tokens
        and len(tags) == len(tokens)
        and set(tags) <= {*TAGS}
    )


@cache
def _parameter_rows(data_dir):
    return sorted(
        read_stored_rows(data_dir, "model_weights"), key=lambda row: row["row_no"]
    )


def sigmoid(z):
    return np.exp(-np.logaddexp(0, -z))


def one_hot(index, size):
    return np.arange(size) == index


class Saved:
    """NumPy reference model with parameters loaded from the ``model_weights`` table."""

    def __init__(self, data_dir, model):
        layers = defaultdict(list)
        for row in _parameter_rows(data_dir):
            if row["model"] == model:
                layers[row["layer"]].append(row)
        self.w = {
            name: np.array([r["weights"] for r in rows])
            for name, rows in layers.items()
        }
        self.b = {
            name: np.array([r["bias"] or 0.0 for r in rows])
            for name, rows in layers.items()
        }
        self.names = {
            name: [r["row_name"] for r in rows] for name, rows in layers.items()
        }
        self.ids = {
            name: i for i, name in enumerate(self.names.get("embed", [])) if name
        }

    def apply(self, layer, *inputs):
        return self.w[layer] @ np.concatenate(inputs) + self.b[layer]

    def relu(self, layer, *inputs):
        return np.maximum(self.apply(layer, *inputs), 0)

    def convolve(self, layer, image):
        """Apply a 3x3 convolution, ReLU and 2x2 max pooling to a channel-first image."""
        filters = self.w[layer].reshape(-1, len(image), 3, 3)
        side = image.shape[1] - 2
        conv_out = self.b[layer][:, None, None] + sum(
            np.tensordot(filters[:, :, i, j], image[:, i : i + side, j : j + side], 1)
            for i in range(3)
            for j in range(3)
        )
        half = side // 2
        windows = np.maximum(conv_out, 0)[:, : 2 * half, : 2 * half].reshape(
            -1, half, 2, half, 2
        )
        return windows.max(axis=(2, 4))

    def image_scores(self, image):
        for layer in ("conv1", "conv2", "conv3"):
            image = self.convolve(layer, image)
        hidden = self.relu("fc1", image.ravel())
        return self.apply(
            "out", self.relu("fc2", hidden) if "fc2" in self.w else hidden
        )

    def lstm(self, steps, state=None):
        """Yield the hidden state and cell state after each time step."""
        h, c = np.zeros((2, len(self.w["lstm"]) // 4)) if state is None else state
        for x in steps:
            i, f, g, o = np.split(self.apply("lstm", x, h), 4)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            yield h, c

    def last_scores(self, steps):
        *_, (h, _) = self.lstm(steps)
        return self.apply("out", h)

    def token_ids(self, tokens):
        return [self.ids.get(token, 0) for token in tokens]

    def tag_scores(self, tokens):
        return [
            self.apply("out", h)
            for h, _ in self.lstm(self.w["embed"][self.token_ids(tokens)])
        ]

    def word_log_probs(self, context):
        return log_softmax(
            self.apply("out", self.relu("fc1", *self.w["embed"][context]))
        )

    def name_scores(self, name):
        h = np.zeros(128)
        for char in name[:-1]:
            h = self.apply("hidden", one_hot(LETTERS.index(char), 57), h)
        return self.apply("out", one_hot(LETTERS.index(name[-1]), 57), h)

    def next_char_scores(self, category, name):
        """Yield the name generator's next-character logits after each character."""
        h = np.zeros(128)
        categories = self.names["categories"]
        for char in name:
            z = (
                one_hot(categories.index(category), 18),
                one_hot((LETTERS + "-").index(char), 59),
                h,
            )
            h = self.apply("hidden", *z)
            yield self.apply("out", h, self.apply("middle", *z))


def states_on_arrival(data_dir):
    """Yield (reading ID, sequence ID, step, late flag, hidden state) in arrival order."""
    model = Saved(data_dir, "state_lstm")
    latest_by_seq = {}
    for row in readings_by_arrival(data_dir):
        last_step, state = latest_by_seq.get(
            row["seq_id"], (-math.inf, model.w["start"])
        )
        is_late = row["step"] <= last_step
        if not is_late:
            [state] = model.lstm([row["x"]], state)
            latest_by_seq[row["seq_id"]] = row["step"], state
        yield row["reading_id"], row["seq_id"], row["step"], is_late, (
            None if is_late else state[0]
        )
