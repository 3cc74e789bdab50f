"""Secret scans: fixed patterns, and a small character network that judges every other candidate.

One pass over the texts collects pattern findings and candidates, each with
the characters around it. The network is trained on labelled findings, its
scores are calibrated on held-out ones, and its threshold is the highest that
still finds the required share of them. Every pattern finding of the corpus
takes part: groups of them train copies of the network side by side, which are
averaged after each pass.
"""

from __future__ import annotations

import copy
import hashlib
import pickle
import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import count_characters, read_table, stored, text_slices, texts_of, unused_name

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
# Characters of the shortest assigned value, and of the shortest rest of a candidate, that can be a secret.
SHORTEST = 6
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
REDACTED = "[secret]"
# Common letter groups and word parts of English, German, French and Spanish; harmless made-up words consist of them.
SYLLABLES = (
    "inter nation national al isation ization respons ibil ibility ities character istic ically under stand standing able counter revolution tele commun "
    "ication electro magnet ic micro trans form ation admin istra tive environ mental develop construct institu tional incompre hens super market photo "
    "graph graphy psycho logical philo soph manu factur ering knowledge work flow down load up date back ground head quarters straight forward over whelm "
    "gesell schaft schafts versicher ungs geschwind igkeit bundes regier verant wort lich arbeit geber kranken haus wissen freund grund stueck lebens mittel "
    "anti consti tution nelle ment gouverne profession nalisme respon sabil idad simul tanea caracter istica desarro llo conoci miento extra ordin aire "
    "example station conversation present company service product customer account index image content public project config default "
    "the and ing ion tion ent her for tha ere ate his con res ver all ons men ith ted ers pro thi wit are ess not ive was ect rea com eve per int est "
    "sta cti ica ist ear ain one our iti rat ein ich der die und den sch cht gen ung ber lich keit heit ver ach zu bei auf les que ait eur eau oir ment "
    "elle ous dans pour aux los ado cion dad mente aba las del por est ble ly er in on at en es re ti or te ed is it al ar st to nt ha se ou le sa"
).split()

# Characters in a window of the network: before its place, and from there on.
BEFORE, AFTER = 24, 48
# Windows of a long candidate begin this far apart; the last one shows at least so many characters after its end.
STEP, FOLLOWING = 24, 8
MIN_RECALL = 0.98
# Made-up findings of both labels, and the pattern findings of the corpus that a copy of the network learns beside them.
MADE_UP_FINDINGS = 8000
GROUP_FINDINGS = 2000
# Spark's driver averages so many copies at most; beyond that, groups grow with the corpus.
MOST_GROUPS = 256
# One finding in so many is held out.
HOLDOUT = 5
# Held-out findings are counted by their logit in steps of this size.
LOGIT_STEP = 0.001


def pattern_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every fixed-pattern match, by start and kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    if len(text) >= 24:
        found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], span[2]))


def merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Places covered by spans that are sorted by start, without overlaps."""
    covered: list[tuple[int, int]] = []
    for start, end, _ in spans:
        if covered and start <= covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]))
        else:
            covered.append((start, end))
    return covered


def encode_window(text: str, at: int, start: int, end: int) -> bytes:
    """The characters around ``at``, one byte each: those of the candidate from start to end above 127, none as 0."""
    first, last = max(0, at - BEFORE), at + AFTER
    inside, outside = max(first, start), min(end, last)
    own = bytes(byte | 128 for byte in text[inside:outside].encode("ascii", "replace"))
    shown = text[first:inside].encode("ascii", "replace") + own + text[outside:last].encode("ascii", "replace")
    return (bytes(BEFORE - (at - first)) + shown).ljust(BEFORE + AFTER, b"\0")


def encode_windows(text: str, start: int, end: int) -> list[bytes]:
    """Overlapping windows from the start of a candidate to the text after its end."""
    return [encode_window(text, at, start, end) for at in range(start, max(start + 1, end + FOLLOWING - AFTER + STEP), STEP)]


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Long runs of secret-like characters, cut where pattern findings begin and end; their parts are marked as known."""
    found, first = [], 0
    known = merged(known)
    for match in CANDIDATE.finditer(text):
        at, last = match.span()
        while first < len(known) and known[first][1] <= at:
            first += 1
        parts, place = [], first
        while place < len(known) and known[place][0] < last:
            start, end = max(at, known[place][0]), min(last, known[place][1])
            parts += [(at, start, False), (start, end, True)]
            at, place = end, place + 1
        for start, end, labelled in [*parts, (at, last, False)]:
            if end - start >= SHORTEST:
                found.append({"start": start, "end": end, "known": labelled, "windows": encode_windows(text, start, end)})
    return found


_SPAN = "start int, end int, kind int".replace(" int", ": int")
_SCANNED = f"doc_id long, base array<struct<{_SPAN}>>, candidates array<struct<start: int, end: int, known: boolean, windows: array<binary>>>"
_BASE_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
_CANDIDATE_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("windows", pa.list_(pa.binary()))]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, others = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            known = pattern_findings(text)
            base.append([{"start": a, "end": b, "kind": kind} for a, b, kind in known])
            others.append(candidates(text, known))
        columns = [batch.column("doc_id"), pa.array(base, _BASE_TYPE), pa.array(others, _CANDIDATE_TYPE)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "base", "candidates"])


@dataclass
class SecretModel:
    """Embedding, convolution, maximum over places and a logistic output, in numpy."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    WIDTH = 5

    @classmethod
    def untrained(cls, seed: int = 0, size: int = 8, filters: int = 24) -> SecretModel:
        rng = np.random.default_rng(seed)
        shapes = {"embed": (256, size), "conv": (cls.WIDTH * size, filters), "bias": (filters,), "out": (filters,), "end": ()}
        return cls({name: rng.normal(0, 0.3 if name == "embed" else 0.1, shape) for name, shape in shapes.items()})

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        embedded = w["embed"][codes].reshape(len(codes), -1)
        size = w["embed"].shape[1]
        values = np.lib.stride_tricks.sliding_window_view(embedded, self.WIDTH * size, axis=1)[:, ::size] @ w["conv"]
        values += w["bias"]
        best = values.argmax(axis=1)
        top = np.maximum(values.max(axis=1), 0)
        return best, top, top @ w["out"] + w["end"]

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[i : i + 512])[-1] for i in range(0, len(codes), 512)]
        return np.concatenate([*parts, np.zeros(0)])

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probabilities that the candidates are secrets."""
        return 1 / (1 + np.exp(-(self.scale * self.logits(codes) + self.shift)))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        best, top, logits = self._forward(codes)
        error = (1 / (1 + np.exp(-logits)) - labels) / len(codes)
        back = error[:, None] * w["out"] * (top > 0)
        shown = codes[np.arange(len(codes))[:, None, None], best[:, :, None] + np.arange(self.WIDTH)]
        chosen = w["embed"][shown].reshape(*best.shape, -1)
        grads = {"out": top.T @ error, "end": error.sum(), "bias": back.sum(0), "conv": np.einsum("nfd,nf->df", chosen, back)}
        places = shown[..., None].astype(np.int64) * w["embed"].shape[1] + np.arange(w["embed"].shape[1])
        embed = np.bincount(places.ravel(), (back[:, :, None] * w["conv"].T).ravel(), w["embed"].size)
        return grads | {"embed": embed.reshape(w["embed"].shape)}


@dataclass
class Training:
    """A network between two passes over its findings, with Adam's running means of slopes and of their squares."""

    weights: dict[str, np.ndarray]
    first: dict[str, np.ndarray]
    second: dict[str, np.ndarray]
    step: int = 0

    @classmethod
    def start(cls, seed: int) -> Training:
        weights = SecretModel.untrained(seed).weights
        return cls(weights, *[{name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2)])

    @classmethod
    def average(cls, copies: list[Training]) -> Training:
        mean = lambda part: {name: np.mean([getattr(one, part)[name] for one in copies], axis=0) for name in copies[0].weights}
        return cls(mean("weights"), mean("first"), mean("second"), max(one.step for one in copies))

    def learn(self, windows: np.ndarray, labels: np.ndarray, seed: int) -> None:
        """One pass over the findings in random order."""
        model, order = SecretModel(self.weights), np.random.default_rng(seed).permutation(len(labels))
        for at in range(0, len(order), 64):
            rows, self.step = order[at : at + 64], self.step + 1
            for name, slope in model.gradients(windows[rows], labels[rows]).items():
                self.first[name] = 0.9 * self.first[name] + 0.1 * slope
                self.second[name] = 0.999 * self.second[name] + 0.001 * slope**2
                size = 0.01 * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
                self.weights[name] = self.weights[name] - size * self.first[name] / (np.sqrt(self.second[name]) + 1e-8)


def calibrated(weights: dict[str, np.ndarray], logits: np.ndarray, truth: np.ndarray, counts: np.ndarray, min_recall: float) -> SecretModel:
    """The network with calibration and threshold from held-out findings, each given with how often it counts."""
    model, share = SecretModel(weights), counts / counts.sum()
    for _ in range(2000):
        error = share * (1 / (1 + np.exp(-(model.scale * logits + model.shift))) - truth)
        model.scale -= 0.05 * float((error * logits).sum() + 0.01 * (model.scale - 1))
        model.shift -= 0.05 * float(error.sum())
    secret = np.flatnonzero(truth == 1)
    secret = secret[np.argsort(logits[secret])]
    passed = np.cumsum(counts[secret])
    lowest = logits[secret[np.searchsorted(passed, (1 - min_recall) * passed[-1], side="right")]]
    model.threshold = float(1 / (1 + np.exp(-(model.scale * lowest + model.shift))))
    return model


def made_up_findings(count: int = MADE_UP_FINDINGS, seed: int = 0) -> tuple[list[bytes], list[int]]:
    """Labelled findings in common formats; every secret here is random and belongs to nobody."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    pick = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    mixed = string.ascii_letters + string.digits
    path = lambda: "/".join(["//" + word() + "." + rng.choice(("com", "org", "net", "io")), *[word() for _ in range(rng.randint(1, 8))]])
    secrets = (
        lambda: pick(mixed, 20, 44),
        lambda: pick(mixed + "+/", 28, 64) + "=" * rng.randint(0, 2),
        lambda: f"{word()[:3]}_{pick(mixed, 24, 40)}",
        lambda: ".".join(pick(mixed + "-_", 16, 40) for _ in range(3)),
        lambda: pick("0123456789ABCDEF", 24, 64),
        lambda: pick(string.ascii_letters, 16, 44),
        lambda: pick(rng.choice((string.ascii_lowercase, string.ascii_uppercase)), 20, 44),
    )
    harmless = (
        lambda: f"{word()}{rng.randint(0, 99)}.{word()}.{rng.choice(('com', 'org', 'net', 'io'))}".rjust(16, "w"),
        lambda: "/".join([word(), word(), word() + str(rng.randint(0, 99)), word()]),
        lambda: f"{rng.randint(1990, 2040)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}.{rng.randint(10, 59)}.00",
        lambda: pick(string.digits, 16, 22),
        lambda: f"{word()}-{word()}-{word()}-{rng.randint(1, 2050)}",
        lambda: f"{word()}_{word()}_{word()}_{rng.randint(1, 99)}=1",
        lambda: rng.choice((str, str.upper, str.capitalize))("".join(rng.choices(SYLLABLES, k=rng.randint(6, 12)))) + rng.choice(("", ".")),
        lambda: rng.choice("=-_.") * rng.randint(16, 80),
        lambda: "".join(word().capitalize() for _ in range(rng.randint(3, 6))).rjust(16, "g"),
        path,
    )
    passphrase = lambda: rng.choice("-_.").join(word() for _ in range(rng.randint(4, 6)))
    named = ("passphrase ", "passphrase: ", "passphrase is ", "password is ", "pass phrase = ", "secret is ")
    leads = (" ", "\n", ' "', "key=", "key: ", "Bearer ", "id = ", "(")
    plain_leads = (" ", "\n", ' "', " ", "see ", "@", "://", "(")
    # Ruled lines and addresses stand near findings of both labels.
    near = lambda: rng.choice((word, word, word, word, word, word, word, lambda: rng.choice("=-_*#") * rng.randint(3, 30), lambda: "https:" + path()))()
    windows, labels = [], []
    for n in range(count):
        label = n % 2
        value = rng.choice(secrets if label else harmless)()
        # Some secrets end a path: the windows that show them are secret, the path alone is not.
        prefix = path() + "/" if label and rng.random() < 0.2 else ""
        lead = " ".join(near() for _ in range(rng.randint(0, 4))) + rng.choice(leads if label else plain_leads)
        # Words joined to a passphrase look like any others: what tells them apart is the text before them.
        named_only = label and rng.random() < 0.08
        if named_only:
            prefix, value, lead = "", passphrase(), lead.rstrip() + " " + rng.choice(named)
        text = lead + prefix + value + rng.choice((" ", '" ', ".\n", ") ")) + " ".join(near() for _ in range(rng.randint(0, 6)))
        start, end = len(lead), len(lead) + len(prefix) + len(value)
        shown = encode_windows(text, start, end)
        telling = shown[:1] if named_only else shown[-1 - len(value) // (2 * STEP) :] if prefix else shown
        windows.append(rng.choice(telling))
        labels.append(label)
    return windows, labels


def _codes(windows: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, BEFORE + AFTER)


def corpus_findings(scanned: DataFrame) -> tuple[DataFrame, int]:
    """Every different window (window, held_out, group) that shows a pattern finding of the corpus, and the number of groups.

    Other corpus candidates have no label: a secret among them would be learned as harmless.
    """
    seen = stored(scanned.select(F.inline("candidates")).filter("known").select(F.explode("windows").alias("window")).distinct())
    groups = min(max(1, -(-seen.count() // GROUP_FINDINGS)), MOST_GROUPS)
    place = F.xxhash64("window")
    return seen.select("window", (F.pmod(place, F.lit(HOLDOUT)) == 0).alias("held_out"), F.pmod(F.xxhash64(place), F.lit(groups)).alias("group")), groups


def train(scanned: DataFrame, min_recall: float = MIN_RECALL, epochs: int = 12, seed: int = 0) -> SecretModel:
    """Fits the network on four fifths of all findings; the rest sets calibration and threshold.

    Every group of corpus findings learns beside all made-up ones, which
    therefore count once per group among the held-out findings too.
    """
    findings, groups = corpus_findings(scanned)
    windows, labels = made_up_findings()
    windows, labels, held = _codes(windows), np.array(labels, float), len(labels) // HOLDOUT
    # A row without a window for each group: one without corpus findings learns from the made-up ones.
    every_group = findings.sparkSession.range(groups).select(F.lit(None).cast("binary").alias("window"), F.col("id").alias("group"))
    learned = findings.filter("not held_out").select("window", "group").union(every_group)
    state = Training.start(seed)
    for epoch in range(epochs):

        def learn(rows: pd.DataFrame) -> pd.DataFrame:
            own = _codes(sorted(bytes(window) for window in rows["window"] if window is not None))
            further = copy.deepcopy(state)
            further.learn(np.concatenate([windows[held:], own]), np.concatenate([labels[held:], np.ones(len(own))]), seed + epoch)
            return pd.DataFrame({"group": rows["group"].iloc[:1], "state": [pickle.dumps(further)]})

        copies = learned.groupBy("group").applyInPandas(learn, "group long, state binary").collect()
        state = Training.average([pickle.loads(row.state) for row in sorted(copies, key=lambda row: row.group)])
    model = SecretModel(state.weights)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"step": np.floor(model.logits(_codes(frame["window"])) / LOGIT_STEP).astype(np.int64)})

    counted = findings.filter("held_out").select("window").mapInPandas(place, "step long").groupBy("step").count().orderBy("step").toPandas()
    return calibrated(
        state.weights,
        np.concatenate([model.logits(windows[:held]), counted["step"].to_numpy(float) * LOGIT_STEP]),
        np.concatenate([labels[:held], np.ones(len(counted))]),
        np.concatenate([np.full(held, float(groups)), counted["count"].to_numpy(float)]),
        min_recall,
    )


def scan_secrets(docs: DataFrame, min_recall: float = MIN_RECALL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with counts and places of its secrets.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the
    pattern findings as kind:start:end), spans (all findings in that form) and
    found (the same as numbers). Places are code points, the end is exclusive.
    A null or empty text has none; repeated rows are scanned each; an empty
    table gives an empty result; other columns are ignored.
    """
    scanned = stored(texts_of(docs).mapInArrow(_scan, _SCANNED))
    model = train(scanned, min_recall)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = lambda spans: ",".join(f"{KINDS[kind]}:{a}:{b}" for a, b, kind in spans)
        for batch in batches:
            open_ones = [[c for c in row if not c["known"]] for row in batch.column("candidates").to_pylist()]
            windows = [c["windows"] for row in open_ones for c in row]
            codes = _codes(window for several in windows for window in several)
            above = iter((model.scores(codes) >= model.threshold).tolist())
            secret = iter([any([next(above) for _ in several]) for several in windows])
            out = []
            for doc_id, base, row in zip(batch.column("doc_id").to_pylist(), batch.column("base").to_pylist(), open_ones, strict=True):
                spans = [(s["start"], s["end"], s["kind"]) for s in base]
                more = sorted(spans + [(c["start"], c["end"], 3) for c in row if next(secret)], key=lambda s: (s[0], s[2]))
                counts = [sum(kind == k for _, _, kind in spans) for k in range(3)]
                found = [{"start": a, "end": b} for a, b, _ in more]
                out.append((doc_id, *counts, hashlib.sha256(text(spans).encode()).hexdigest(), text(more), found))
            columns = zip(*out, strict=True) if out else [()] * 7
            kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "found"]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)

    returned = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, found array<struct<start: int, end: int>>"
    return scanned.mapInArrow(judge, returned)


def secret_places(texts: list[str], model: SecretModel) -> list[list[tuple[int, int]]]:
    """Places of all secrets of every text, in order: pattern findings, and candidates that the network marks."""
    places, asked, windows = [], [], []
    for row, text in enumerate(texts):
        known = pattern_findings(text)
        places.append([(start, end) for start, end, _ in known])
        for found in candidates(text, known):
            if not found["known"]:
                asked += [(row, found["start"], found["end"])] * len(found["windows"])
                windows += found["windows"]
    codes = _codes(windows)
    for row, start, end in {asked[i] for i in np.flatnonzero(model.scores(codes) >= model.threshold)}:
        places[row].append((start, end))
    return [sorted(own) for own in places]


def without_places(text: str, places: list[tuple[int, int]], replacement: str) -> str:
    parts, at = [], 0
    for start, end in places:
        if start >= at:
            parts += [text[at:start], replacement]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, replacement: str = REDACTED, min_recall: float = MIN_RECALL) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced, and ``n_chars`` counted anew where it is a column.

    Once the network is trained, one pass finds and replaces, so every row
    loses what stands in its own text, also where its doc_id is null or
    repeats. Null and empty texts stay as they are; an empty table gives an
    empty result; all columns return.
    """
    model = train(texts_of(docs).mapInArrow(_scan, _SCANNED), min_recall)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole):
                old = [text.decode() for text in texts]
                new = [without_places(text, places, replacement) if places else text for text, places in zip(old, secret_places(old, model), strict=True)]
                empty = np.array([not given for given in batch.column("text").is_valid().to_pylist()], bool)
                changed = pa.array([a != b for a, b in zip(old, new, strict=True)], pa.bool_())
                rest = batch.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(new, pa.string(), mask=empty), changed], names=[*rest.schema.names, "text", marker])

    marker = unused_name(docs, "_changed")
    rest = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.drop("text").schema)
    replaced = docs.withColumn("text", F.col("text").cast("string")).mapInArrow(replace, f"{rest}, text string, `{marker}` boolean".lstrip(", "))
    return count_characters(replaced, F.col(marker)).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passwords, keys or tokens, and where?"""
    return scan_secrets(read_table(spark, folder, "documents"))
