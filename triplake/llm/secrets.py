"""Secret scanning with linked multi-part credentials.

Patterns that are telling on their own (a named secret, an access key id, a long hex string) are
always reported. A bare token or a short named password proves little, so it is a weak candidate:
it is reported only where an access identifier and an endpoint stand close to it in the same text.
An access key id needs no endpoint beside it, as it names its service itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
BARE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
# A name may follow a prefix, as in DB_USER, but a secret access key identifies nobody.
IDENTIFIER = r"""(?i)(?:\b|(?<=_)(?<!secret_))(?:user(?:name)?|login|client_id|account|access_key(?:_id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]+"""
ENDPOINT = r"(?i)\b(?:https?|postgres|postgresql|mysql|mongodb|redis|amqp|s3|ftp|jdbc:[a-z]+)://[^\s\"'<>]+"
# In the order in which spans of equal start are listed.
KINDS = ["assign", "access", "hex", "short", "bare"]
STRONG_LENGTH = 12
SCOPE = 200
BLOCK = 256
_SPAN = "struct<start:int,rank:int,end:int,strong:boolean>"
_SPANS = f"array<{_SPAN}>"
_PARTS = f"array<struct<start:int,secret:{_SPAN},name:int,endpoint:int,named:boolean,placed:boolean>>"


def scan(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Map the items of an array that isn't empty from left to right, with a running state.

    ``step`` takes the state and an item and gives the mapped item and the next state; ``kind`` is the
    result's type. Each step of a fold copies what it has so far, so items are folded in blocks, and the
    blocks into the whole.
    """

    def add(done: Column, item: Column) -> Column:
        out, after = step(done["state"], item)
        return F.struct(F.concat(done["out"], F.array(out).cast(kind)).alias("out"), after.alias("state"))

    def add_block(done: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(F.array().cast(kind).alias("out"), done["state"].alias("state")), add)
        return F.aggregate(F.array(own), done, lambda d, o: F.struct(F.concat(d["blocks"], F.array(o["out"])).alias("blocks"), o["state"].alias("state")))

    # The array of one element names the items, so that they are worked out once.
    blocks = F.flatten(F.transform(F.array(items), lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: F.slice(p, i, F.lit(BLOCK)))))
    start = F.struct(F.array().cast(f"array<{kind}>").alias("blocks"), state.alias("state"))
    return F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["blocks"]))


def spans(text: Column, pattern: str, rank: int, strong=lambda match: F.lit(True)) -> Column:
    """Code-point spans of a pattern's matches, left to right.

    The text between matches and the matches themselves give the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), strong(pair["match"]).alias("strong")), end

    found = scan(F.filter(pairs, lambda p: p["match"].isNotNull()), F.lit(0), step, _SPANS)
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(_SPANS))


def linked(weak: Column, names: Column, endpoints: Column, scope: int) -> Column:
    """The weak candidates that start within ``scope`` characters of both a name and an endpoint.

    All parts are put in order of their start. Going through them once each way, the last name and the
    last endpoint passed are the nearest ones on that side.
    """
    no = F.lit(None).cast("int")

    def part(found: Column, secret: bool = False, name: bool = False, endpoint: bool = False) -> Column:
        own = lambda s: F.struct(s["start"], F.when(F.lit(secret), s), F.when(F.lit(name), s["start"]), F.when(F.lit(endpoint), s["start"]), F.lit(False), F.lit(False))
        return F.transform(found, own).cast(_PARTS)

    def step(last: Column, p: Column) -> tuple[Column, Column]:
        name, endpoint = F.coalesce(p["name"], last["name"]), F.coalesce(p["endpoint"], last["endpoint"])
        near = lambda place: F.coalesce(F.abs(p["start"] - place) <= scope, F.lit(False))
        seen = F.struct(p["start"], p["secret"], p["name"], p["endpoint"], p["named"] | near(name), p["placed"] | near(endpoint))
        return seen, F.struct(name.alias("name"), endpoint.alias("endpoint"))

    parts = F.sort_array(F.concat(part(weak, secret=True), part(names, name=True), part(endpoints, endpoint=True)))
    for _ in range(2):
        parts = F.reverse(scan(parts, F.struct(no.alias("name"), no.alias("endpoint")), step, _PARTS))
    return F.transform(F.filter(parts, lambda p: p["secret"].isNotNull() & p["named"] & p["placed"]), lambda p: p["secret"])


def find_secrets(docs: DataFrame, scope: int = SCOPE, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Find the secrets of every text.

    Strong kinds: ``assign`` (a named secret of 12 characters or more), ``access`` (an access key
    id) and ``hex`` (16 digits or more). Weak kinds, reported only within ``scope`` characters of
    both an access identifier and an endpoint, or of an access key id: ``short`` (a shorter named
    secret) and ``bare`` (a 40-character token). Returns one row per input row: the columns in ``keep`` (all by default) and
    ``secrets``, an array of (start, end, kind, strong) in order of start, then kind; positions count
    code points and the end is exclusive. Null text counts as empty and has none. Repeated rows are
    scanned each. An input column named ``secrets`` is replaced. Every text is judged on its own, so
    nothing is shuffled or set aside.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= STRONG_LENGTH
    own = docs.select(
        F.struct(*keep).alias("kept"),
        F.concat(spans(text, ASSIGN, 0, long_value), spans(text, ACCESS, 1), spans(text, HEX, 2), spans(text, BARE, 4, lambda _: F.lit(False))).alias("found"),
        text.alias("text"),
    )
    weak, key_ids = F.filter("found", lambda s: ~s["strong"]), F.filter("found", lambda s: s["rank"] == 1)
    near = linked(weak, F.concat(key_ids, spans(F.col("text"), IDENTIFIER, 0)), F.concat(key_ids, spans(F.col("text"), ENDPOINT, 0)), scope)
    near = F.when(F.exists("found", lambda s: ~s["strong"]), near).otherwise(F.array().cast(_SPANS))
    own = own.select("kept", F.array_sort(F.concat(F.filter("found", lambda s: s["strong"]), near)).alias("found"))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), F.when((s["rank"] == 0) & ~s["strong"], 4).otherwise(s["rank"] + 1))
    secrets = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kind(s).alias("kind"), s["strong"].alias("strong")))
    return own.select("kept.*", secrets.alias("secrets"))


def span_list(found: Column) -> Column:
    """Spans as one text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """Replace each span of a text by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, F.lit(mask)))
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    finish = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, start, step, finish)).otherwise(text)
