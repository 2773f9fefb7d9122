"""Cluster failed attempts by cause, using their full tracebacks.

Error texts that share most of their words are assigned the same cause. A traceback truncated before
its error text is assigned the cause whose complete tracebacks have the same stack frames. The number
of clusters is not fixed in advance, and no step needs an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.text import error_signature, mask_numbers
from meterlake.operators.hierarchy import find_nearest_marked_ancestor
from meterlake.operators.keyed import last_per_key, lookup
from meterlake.plans.operations.attempts import failed
from meterlake.session import checkpointed

# Minimum cosine similarity between the word sets of two error texts to link them to one cause.
SIMILARITY_THRESHOLD = 0.5

# A truncated traceback is assigned a cause that gets more than this fraction of its frames' votes.
MAJORITY_THRESHOLD = 0.5

# Indented lines are the stack trace. All other lines, except the header, are the error text.
_TRACEBACK_LINE_PATTERN = r"(?m)^(?:[ \t]|Traceback \().*\R?"
_STACK_FRAME_PATTERN = r"(?m)^[ \t]+((?:File|at) .*\S)"
_WORD_PATTERN = r"[\p{L}_/]{2,}"
_CAMEL_CASE_PART_PATTERN = r"\p{Lu}\p{Ll}+"


def cluster_failures(load_log: DataFrame) -> DataFrame:
    """Return one row per failed attempt, with its `cause_id` and that cause's most frequent message.

    `matched_by` records how the cause was assigned: by 'message', by 'stack', or 'nothing', in which
    case the cause is null. `cause_failures` counts the attempts with the same cause.
    """
    traceback = F.coalesce("mensaje_error", F.lit(""))
    failures = load_log.where(failed()).select(
        "id_log",
        "id_carga",
        _extract_error_text(traceback).alias("text"),
        F.regexp_extract_all(traceback, F.lit(_STACK_FRAME_PATTERN)).alias("calls"),
    )
    causes = _cluster_error_texts(failures.where(F.isnotnull("text")))
    with_causes = checkpointed(lookup(failures, causes, ["text"]).drop("text"))
    matched = with_causes.where(F.isnotnull("cause"))
    unmatched = with_causes.where(F.isnull("cause")).drop("cause")
    inferred = unmatched.join(
        _infer_causes_from_stack(unmatched, matched), "id_log", "left"
    )
    match_method = F.when(F.isnull("cause"), "nothing").otherwise("stack")
    result = checkpointed(
        matched.withColumn("matched_by", F.lit("message"))
        .unionByName(inferred.withColumn("matched_by", match_method))
        .select("id_log", "id_carga", "cause.*", "matched_by")
    )
    cluster_sizes = result.groupBy("cause_id").agg(F.count("*").alias("cause_failures"))
    return lookup(result, cluster_sizes, ["cause_id"])


def _extract_error_text(traceback: Column) -> Column:
    text = F.trim(
        mask_numbers(F.regexp_replace(traceback, _TRACEBACK_LINE_PATTERN, "")),
        F.lit("\r\n"),
    )
    return F.nullif(text, F.lit(""))


def _words(text: Column) -> Column:
    """Return the distinct words of `text`, including both CamelCase names and their parts."""
    matches = (
        F.regexp_extract_all(text, F.lit(pattern), 0)
        for pattern in (_WORD_PATTERN, _CAMEL_CASE_PART_PATTERN)
    )
    return F.array_distinct(F.transform(F.concat(*matches), lambda word: F.lower(word)))


def _cluster_error_texts(failures: DataFrame) -> DataFrame:
    """Map each distinct `text` to its `cause`, a struct of `cause_id` and error signature.

    For each word, the most frequent text containing it is a candidate parent. A text is compared only
    with the candidates for its own words, and linked to the most similar one. Links therefore lead to
    increasingly frequent texts, and the root represents the cause. The root's first attempt provides
    the id.
    """
    texts = checkpointed(
        failures.groupBy("text")
        .agg(F.min("id_log").alias("id"), F.count("*").alias("failures"))
        .withColumn("words", _words(F.col("text")))
    )
    text_words = texts.select("id", "failures", F.explode("words").alias("word"))
    parent_by_word = text_words.groupBy("word").agg(
        F.max(F.struct("failures", "id"))["id"].alias("parent")
    )
    candidates = (
        lookup(text_words, parent_by_word, ["word"])
        .select("id", "parent")
        .where("id != parent")
    )
    overlap = F.size(F.array_intersect("words", "parent_words"))
    similar_pairs = (
        candidates.distinct()
        .join(texts.select("id", "words"), "id")
        .join(texts.select("id", "words").toDF("parent", "parent_words"), "parent")
        .withColumn(
            "similarity",
            overlap / F.sqrt(F.size("words")) / F.sqrt(F.size("parent_words")),
        )
        .where(F.col("similarity") >= SIMILARITY_THRESHOLD)
        .select("id", "parent", "similarity")
    )
    links = last_per_key(similar_pairs, ["id"], ["similarity", "parent"])
    roots = find_nearest_marked_ancestor(
        texts.join(links, "id", "left").withColumn("marked", F.isnull("parent"))
    )
    cause = F.struct(
        F.col("id").alias("cause_id"), error_signature(F.col("text")).alias("cause")
    )
    causes = texts.select(F.col("id").alias("ancestor"), cause.alias("cause"))
    return texts.join(roots, "id").join(causes, "ancestor").select("text", "cause")


def _infer_causes_from_stack(unmatched: DataFrame, matched: DataFrame) -> DataFrame:
    """Infer the `cause` of each `unmatched` attempt whose stack frames give a weighted majority.

    Each stack feature votes for the cause it occurs with most often, weighted by the square of that
    cause's share. Features common to all causes, such as the outermost frame, carry little weight.
    """
    counts = (
        matched.select("cause", _stack_features())
        .groupBy("clue", "cause")
        .agg(F.count("*").alias("seen"))
    )
    votes = counts.groupBy("clue").agg(
        F.max(F.struct("seen", "cause"))["cause"].alias("cause"),
        F.pow(F.max("seen") / F.sum("seen"), 2).alias("vote"),
    )
    vote_totals = (
        lookup(unmatched.select("id_log", _stack_features()), votes, ["clue"], "inner")
        .groupBy("id_log", "cause")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("id_log")
        .agg(
            F.max(F.struct("votes", "cause")).alias("winner"),
            F.sum("votes").alias("votes"),
        )
    )
    inferred = vote_totals.where(
        F.col("winner.votes") > MAJORITY_THRESHOLD * F.greatest("votes", F.lit(1.0))
    )
    return inferred.select("id_log", "winner.cause")


def _stack_features() -> Column:
    """Explode a stack into exact frames and caller-callee pairs; pairs tolerate line number changes."""
    masked_frames = F.transform("calls", mask_numbers)
    call_pairs = F.zip_with(
        F.array_prepend(masked_frames, ""),
        masked_frames,
        lambda a, b: F.concat(a, F.lit(">"), b),
    )
    return F.explode(F.array_compact(F.array_union("calls", call_pairs))).alias("clue")
