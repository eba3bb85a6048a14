"""Find secrets in texts: known forms, and strings of high entropy.

Known forms are found by patterns. Beyond them, long strings of letters, digits
and signs are read with a window that slides by one character: the counts of the
characters in it, and from them its Shannon entropy, are updated for the one that
comes in and the one that goes. The fewer characters a string is drawn from, the
less entropy it needs. Strings of a harmless form are left out, and so are names
and glued words: most of their neighbouring letters are pairs that words often
have. All of it is DataFrame expressions; positions count characters (code points).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed: pattern, shortest match, group measured.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    "access": (r"AKIA[A-Z0-9]+", 18, 0),
    # A run of at least 16 is the whole run, as for one or more; shorter runs needn't be listed first.
    "hex": (r"[0-9a-f]{16,}", 16, 0),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
WINDOW = 20
# Least entropy in bits per character of some window, by the characters of the string; the first form that fits counts.
# But for hexadecimal digits, over 99 in 100 random strings of 20 characters reach it.
LEAST_BITS = {r"^([0-9a-f]+|[0-9A-F]+)$": 3.0, r"^([a-z+/_-]+|[A-Z+/_-]+)$": 3.15, r"^([a-z0-9+/_-]+|[A-Z0-9+/_-]+)$": 3.3,
              r"^[A-Za-z+/_-]+$": 3.5, "": 3.55}
# Forms that are no secrets: identifiers in groups, placeholders, runs through the alphabet, paths of words.
HARMLESS = (r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|example|placeholder|changeme|your[_-]"
            r"|abcdefgh|12345678"
            # Words with signs between them, each lower case, upper case or capitalised. Written as what they don't
            # hold, since a repeated group would take more stack the longer the string is.
            r"|(?-i:^(?=[A-Za-z]+[/_-])(?![A-Za-z/_-]*([/_-]{2}|[/_-]$|[a-z][A-Z]|[A-Z]{2}[a-z]))[A-Za-z/_-]+$)")
# Pairs of letters that are frequent in English, French, German and Spanish words; about one in four random pairs is.
PAIRS = ("aa ab ac ad ae ai al am an ao ar as at au be bl bo ca ce ch ci co ct da de di do du ea eb ec ed ee eg eh ei el em "
         "en eo ep eq er es et eu ev ex ez fi fo ga ge ha hb he hh hi hl hn ho hs ht ia ic ie il im in io ir is it ja ke la "
         "le lf li ll lo lu ly ma me mi mp na nb nc nd ne ng nh ni nl nm nn no np nq nr ns nt nu nv oa oc od of oi ol om on "
         "op or os ot ou pa pe pf po pr qu ra rb rc re rh ri rl rm rn ro rr rs rt sa sc se sh si sl sm so sr ss st su ta te "
         "th ti to tr ts tt tu ty tz ua ue ui ul um un uo up ur us ut ux ve vi vo wh xe xt zu").split()
# Places where two letters stand side by side, and those with a frequent pair. A change to upper case begins a new word.
ANY_PAIR, WORD_PAIR = "(?=[A-Za-z]{2})", f"(?=(?![a-z][A-Z])(?i:{'|'.join(PAIRS)}))"
MASK = "[SECRET]"
SPANS = "array<struct<start: int, kind: int, end: int, hit: string>>"


def found(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their places, from the lengths of the matches and of what stands between them."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("long"), hit.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    placed = F.aggregate(pairs, start, lambda done, x: F.struct(
        (done.at + x.gap + x.long).alias("at"),
        F.concat(done.spans, F.array(F.struct((done.at + x.gap).alias("start"), F.lit(kind).alias("kind"),
                                              (done.at + x.gap + x.long).alias("end"), x.hit.alias("hit")))).cast(SPANS)
        .alias("spans")))
    return F.when(text.rlike(pattern), placed.spans).otherwise(F.array().cast(SPANS))


def long_enough(spans: Column, pattern: str, least: int, group: int) -> Column:
    """The spans whose measured group has at least ``least`` characters."""
    return F.filter(spans, lambda s: F.length(F.regexp_extract(s.hit, pattern, group)) >= least)


def window_entropy(string: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of the string."""
    def part(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def pairs(codes: Column) -> Column:
        return F.transform(codes, lambda c, i: F.struct(
            c.alias("new"), F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(-1).alias("old"), i.alias("i")))

    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    steps = F.get(F.transform(F.array(codes), pairs), F.lit(0))  # as the one element of an array, the codes are worked out once
    empty = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def slide(done: Column, x: Column) -> Column:
        more, less = F.get(done.counts, x.new), F.get(done.counts, x.old)
        same = x.new == x.old
        total = done["sum"] + F.when(same, 0.0).otherwise(
            part(more + 1) - part(more) + F.when(x.old >= 0, part(less - 1) - part(less)).otherwise(0.0))
        counts = F.transform(done.counts, lambda n, j: n + (j == x.new).cast("int") - (j == x.old).cast("int"))
        entropy = F.when(x.i >= WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(done.best, entropy).alias("best"))

    return F.aggregate(steps, empty, slide).best


def outside(string: Column, known: Column) -> Column:
    """The parts of a string's span that no known span covers."""
    inner = F.filter(known, lambda k: (k.end > string.start) & (k.end < string.end))
    starts = F.array_distinct(F.concat(F.array(string.start), F.transform(inner, lambda k: k.end)))
    free = F.filter(starts, lambda at: ~F.exists(known, lambda k: (k.start <= at) & (at < k.end)))

    def part(at: Column) -> Column:
        later = F.filter(known, lambda k: k.start > at)
        end = F.least(string.end, F.array_min(F.transform(later, lambda k: k.start)))
        return F.struct(at.alias("start"), string.kind.alias("kind"), end.alias("end"),
                        F.substring(string.hit, at - string.start + 1, end - at).alias("hit"))

    return F.transform(free, part)


def like_words(string: Column) -> Column:
    """True if at least half of the string's letter pairs are frequent in words, and they make up much of the string."""
    frequent = F.regexp_count(string, F.lit(WORD_PAIR))
    return (frequent >= 0.5 * F.regexp_count(string, F.lit(ANY_PAIR))) & (frequent >= 0.3 * F.length(string))


def least_entropy(string: Column) -> Column:
    """The entropy that a string of these characters needs."""
    return F.coalesce(*(F.when(string.rlike(form), bits) for form, bits in LEAST_BITS.items()))


def find_secrets(docs: DataFrame, into: str = "spans") -> DataFrame:
    """Add a column ``into`` to ``docs`` (text): start, kind, end of each secret, in order.

    ``kind`` is assign, access, hex or entropy; ends are exclusive. Of a
    string that overlaps a known form, the parts outside it are judged by
    themselves; known forms may overlap.
    Null and empty texts have none. A column of that name is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop(into)
    known = [long_enough(found(text, pattern, i), pattern, least, group)
             for i, (pattern, least, group) in enumerate(KINDS.values())]
    rows = rows.withColumns({"_known": F.concat(*known), "_strings": found(text, CANDIDATE, len(KINDS))})
    rows = rows.withColumn("_strings", F.filter("_strings", lambda s: ~s.hit.rlike(HARMLESS)))
    rows = rows.withColumn("_strings", F.flatten(F.transform("_strings", lambda s: outside(s, F.col("_known")))))
    rows = rows.withColumn("_strings", F.filter("_strings", lambda s: (
        F.length(s.hit) >= WINDOW) & ~s.hit.rlike(HARMLESS) & ~like_words(s.hit)))
    rows = rows.withColumn("_strings", F.filter("_strings", lambda s: window_entropy(s.hit) >= least_entropy(s.hit)))
    names = F.array(*map(F.lit, [*KINDS, "entropy"]))
    spans = F.transform(F.array_sort(F.concat("_known", "_strings")), lambda s: F.struct(
        s.start.alias("start"), F.get(names, s.kind).alias("kind"), s.end.alias("end")))
    return rows.withColumn(into, spans).drop("_known", "_strings")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace each secret in ``text`` by a mask; touching spans share one. Null texts stay null."""
    rows = find_secrets(docs, into="_spans")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate("_spans", start, lambda a, s: F.struct(
        F.greatest(a.at, s.end).alias("at"),
        F.when(s.start < a.at, a.out).otherwise(F.concat(
            a.out, F.substring(F.col("text"), a.at + 1, s.start - a.at), F.lit(MASK))).alias("out")))
    rows = rows.withColumn("_done", F.when(F.size("_spans") > 0, done))
    rest = F.substring(F.col("text"), F.col("_done.at") + 1, F.length("text"))
    return rows.withColumn("text", F.when(F.col("_done").isNull(), F.col("text")).otherwise(
        F.concat("_done.out", rest))).drop("_spans", "_done").select(docs.columns)
