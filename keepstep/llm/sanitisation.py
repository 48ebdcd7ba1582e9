"""PII sanitisation based on information disclosure (Sánchez and Batet, 2016). Runs entirely in the JVM.

Masking PII is not enough if it can be inferred from the surrounding terms. An entity mentioned in n(e) of N documents
has information content IC(e) = log(N / n(e)). A term discloses PMI(e; t) = log(N n(e, t) / (n(e) n(t))) of that
information, where n(t) documents contain the term and n(e, t) contain both at any position. A term that reaches the
disclosure threshold is replaced with its first generalisation below the threshold, or removed if there is none.

To discount chance co-occurrences, each term's counts are smoothed with a fractional pseudo-document that mentions the
entity at the corpus-wide rate. This shrinks low-support estimates the most while still evaluating every entity.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    left,
    lit,
    log,
    lower,
    posexplode,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.functions.columns import columns
from keepstep.llm.arrays import (
    extract_all,
    binary_search_floor,
    let,
    find_match_spans,
    or_empty,
    replace_spans,
    span,
)
from keepstep.llm.corpus import (
    TEXT_KEY,
    saved,
    text_key,
    text_or_empty,
    with_columns_once,
    join_as_struct,
    with_text,
)
from keepstep.llm.personal_data import TERM_CHARACTER, find_pii_spans
from keepstep.operators.joins import join_skewed, get_shuffle_partitions

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = f"{TERM_CHARACTER}+"
_STEM_CHARACTERS = 3
# Number of a text's entities that one task pairs with its terms. Does not affect the result.
_ENTITIES_PER_BLOCK = 32


def stem_only(term: Column) -> Column:
    """Generalise a term to its prefix plus an ellipsis, as is common for postcodes and surnames."""
    stem = concat(left(term, lit(_STEM_CHARACTERS)), lit("…"))
    return when(F.length(term) > _STEM_CHARACTERS, array(stem)).otherwise(array())


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configuration for which entities to protect and how much disclosure to allow.

    Attributes:
        max_disclosure: Disclosure threshold, as a fraction of an entity's information content.
        smoothing: Number of pseudo-documents, independent of the entity, added to each term's document count.
        names: Words or phrases to protect in addition to the PII detected by patterns.
        broader: Maps a lowercase term to an array of increasingly general forms, e.g. through a taxonomy lookup.
    """

    max_disclosure: float = 0.9
    smoothing: float = 0.5
    names: Sequence[str] = ()
    broader: Callable[[Column], Column] = stem_only

    def forms(self, term: Column) -> Column:
        return array_prepend(or_empty(self.broader(term)), term)

    def is_exceeded(
        self,
        joint_count: Column,
        with_form: Column,
        with_entity: Column,
        documents: int,
    ) -> Column:
        """Check whether a form reaches the disclosure threshold for an entity, given their document frequencies."""
        prior = with_entity / documents
        posterior = (joint_count + self.smoothing * prior) / (
            greatest(with_form, joint_count) + self.smoothing
        )
        pmi = log(posterior / prior)
        return (pmi > 0) & (pmi >= self.max_disclosure * -log(prior))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace PII spans with spaces so that their contents are not extracted as terms."""
    return replace_spans(text, spans, lambda _, length: repeat(lit(" "), length))


def _summarise_distinct_texts(pii_docs: DataFrame) -> DataFrame:
    """Return one row per distinct text with its number of `copies` and its distinct `entities` and `terms`."""
    texts = pii_docs.groupBy(text_key()).agg(
        first("text").alias("text"),
        first("__spans").alias("spans"),
        count("*").alias("copies"),
    )
    entities = array_distinct(
        transform(
            "spans", lambda pii_span: xxhash64(pii_span["kind"], pii_span["entity"])
        )
    )
    terms = transform(
        extract_all(_mask_spans(col("text"), col("spans")), _TERM_PATTERN),
        lambda term: lower(term),
    )
    return texts.select(
        TEXT_KEY,
        "copies",
        entities.alias("entities"),
        array_distinct(terms).alias("terms"),
    )


def _build_entity_blocks(texts: DataFrame) -> Checkpoint:
    """Split each text's `entities` into numbered blocks and attach their document frequencies as `with_entity`.

    Entities that occur in exactly the same texts have identical counts, so they are merged and evaluated once. A
    directory with thousands of addresses found nowhere else therefore costs no more than a text with one.
    """
    mentions = texts.select(TEXT_KEY, "copies", explode("entities").alias("mention"))
    mention_counts = mentions.groupBy("mention").agg(
        bit_xor(xxhash64(TEXT_KEY)).alias("entity"),
        F.sum("copies").alias("with_entity"),
    )
    with saved(mention_counts) as counts:
        with_counts = join_skewed(
            mentions, counts.rows, ["mention"], [TEXT_KEY], table_bytes=counts.size
        )
        entities = sort_array(collect_set(struct("entity", "with_entity")))
        entities_by_text = with_counts.groupBy(TEXT_KEY).agg(entities.alias("all"))
        starts = sequence(lit(1), size("all"), lit(_ENTITIES_PER_BLOCK))
        blocks = transform(
            starts, lambda start: F.slice("all", start, _ENTITIES_PER_BLOCK)
        )
        return saved(
            entities_by_text.select(
                TEXT_KEY, posexplode(blocks).alias("block", "entities")
            )
        )


def _count_form_frequencies(
    docs: DataFrame, terms: DataFrame, policy: DisclosurePolicy
) -> Checkpoint:
    """Return each text's `copies` and distinct `forms`, with corpus-wide document frequencies as `with_form`."""
    doc_terms = array_distinct(extract_all(text_or_empty(), _TERM_PATTERN))
    forms = flatten(transform(doc_terms, lambda term: let(lower(term), policy.forms)))
    hashes = array_distinct(transform(forms, lambda form: xxhash64(form)))
    # Aggregate before the join so that each task shuffles only one row for a common word.
    with saved(
        docs.select(explode(hashes).alias("form")).groupBy("form").count()
    ) as counts:
        with_counts = join_skewed(
            terms, counts.rows, ["form"], [TEXT_KEY], "left", table_bytes=counts.size
        )
        form_frequency = struct("form", coalesce("count", lit(0)).alias("with_form"))
        return saved(
            with_counts.groupBy(TEXT_KEY, "copies").agg(
                collect_set(form_frequency).alias("forms")
            )
        )


def _find_disclosing_forms(
    docs: DataFrame, texts: DataFrame, terms: DataFrame, policy: DisclosurePolicy
) -> Checkpoint:
    """Return the (text key, `form`) pairs that reach the disclosure threshold for any entity in the text."""
    is_disclosing = partial(
        policy.is_exceeded,
        with_form=col("with_form"),
        with_entity=col("with_entity"),
        documents=docs.count(),
    )
    with _build_entity_blocks(texts) as blocks, _count_form_frequencies(
        docs, terms, policy
    ) as forms:
        repartitioned = blocks.rows.join(forms.rows, TEXT_KEY).repartition(
            get_shuffle_partitions(docs.sparkSession), TEXT_KEY, "block"
        )
        pairs = repartitioned.select(
            TEXT_KEY, "copies", "entities", inline("forms")
        ).select("*", inline("entities"))
        # Prune pairs that would stay below the threshold even if the form occurred in every document with the entity.
        with saved(
            pairs.drop("entities").filter(is_disclosing(col("with_entity")))
        ) as candidates:
            joint_counts = candidates.rows.groupBy(
                "entity", "form", "with_entity", "with_form"
            ).sum("copies")
            with saved(
                joint_counts.filter(is_disclosing(col("sum(copies)"))).select(
                    "entity", "form"
                )
            ) as disclosing:
                join_keys = disclosing.rows.columns
                matched = join_skewed(
                    candidates.rows,
                    disclosing.rows,
                    join_keys,
                    [TEXT_KEY],
                    "semi",
                    table_bytes=disclosing.size,
                )
                return saved(matched.select(TEXT_KEY, "form").distinct())


def _plan_replacements(
    docs: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> Checkpoint:
    """Return each text's sorted disclosing `terms` and their `substitutes` (null if a term has no safe form)."""
    with ExitStack() as stack:
        texts = stack.enter_context(saved(_summarise_distinct_texts(pii_docs))).rows
        terms = (
            texts.select(TEXT_KEY, "copies", explode("terms").alias("term"))
            .select("*", posexplode(policy.forms(col("term"))).alias("level", "form"))
            .withColumn("form", xxhash64("form"))
        )
        disclosing = stack.enter_context(
            _find_disclosing_forms(docs, texts, terms, policy)
        )
        unsafe_terms = join_skewed(
            terms,
            disclosing.rows,
            [TEXT_KEY, "form"],
            ["term"],
            "semi",
            table_bytes=disclosing.size,
        )
        max_levels = unsafe_terms.groupBy(TEXT_KEY, "term").agg(
            F.max("level").alias("level")
        )
        substitute = get(policy.forms(col("term")), col("level") + 1).alias(
            "substitute"
        )
        plans = max_levels.groupBy(TEXT_KEY).agg(
            sort_array(collect_list(struct("term", substitute))).alias("all")
        )
        return saved(
            plans.selectExpr(
                TEXT_KEY, "all.term AS terms", "all.substitute AS substitutes"
            )
        )


def _build_redaction_spans(text: Column, pii_spans: Column, plan: Column) -> Column:
    """Build spans with a `kind` and `replacement` for all PII and every occurrence of a term in `plan`."""

    def redact_pii(pii_span: Column) -> Column:
        mask = concat(lit("["), upper(pii_span["kind"]), lit("]"))
        return span(
            pii_span["start"], pii_span["end"], kind=pii_span["kind"], replacement=mask
        )

    def redact_term(term_span: Column) -> Column:
        def redact_if_planned(term: Column, index: Column) -> Column:
            substitute = get(plan["substitutes"], index)
            kind = when(substitute.isNull(), REMOVED).otherwise(GENERALISED)
            redaction = span(
                term_span["start"],
                term_span["end"],
                kind=kind,
                replacement=coalesce(substitute, lit("[REMOVED]")),
            )
            return when(get(plan["terms"], index) == term, redaction)

        term = lower(term_span["value"])
        return let(
            term,
            lambda lowered: let(
                binary_search_floor(plan["terms"], lowered),
                lambda index: redact_if_planned(lowered, index),
            ),
        )

    term_spans = let(
        _mask_spans(text, pii_spans),
        lambda masked_text: find_match_spans(masked_text, _TERM_PATTERN),
    )
    term_redactions = or_empty(
        when(plan.isNotNull(), array_compact(transform(term_spans, redact_term)))
    )
    return sort_array(concat(transform(pii_spans, redact_pii), term_redactions))


def _with_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Add `__spans`. Only documents containing PII are checkpointed and joined; the rest skip both steps."""
    scanned_docs = with_columns_once(
        docs, __spans=find_pii_spans(text_or_empty(), policy.names)
    )
    pii_docs = saved(scanned_docs.filter(size("__spans") > 0)).rows
    with_plan = join_as_struct(
        pii_docs, _plan_replacements(docs, pii_docs, policy), "__plan"
    )
    with_redactions = with_columns_once(
        with_plan,
        __spans=_build_redaction_spans(col("text"), col("__spans"), col("__plan")),
    ).drop("__plan")
    empty_spans = array().cast(with_redactions.schema["__spans"].dataType)
    return (
        scanned_docs.filter(size("__spans") == 0)
        .withColumn("__spans", empty_spans)
        .unionByName(with_redactions)
    )


def _sanitised_text() -> Column:
    return replace_spans(
        col("text"), col("__spans"), lambda redaction, _: redaction["replacement"]
    )


def find_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Find PII and the terms from which it could be inferred after masking.

    Adds `spans` and `sanitised_text`. Spans use code point offsets, are sorted by start, and have a `kind` and a
    `replacement`. The kind is `generalised`, `removed` or one from `find_pii_spans`. Every occurrence of a disclosing
    term is replaced in documents that contain the entity it discloses. Documents without entities are never
    changed. Existing `spans` and `sanitised_text` columns are overwritten; all other columns are preserved.

    All rows are returned, and empty input gives empty output. Null text has no spans and stays null. IDs are ignored.
    Duplicate texts and rows count as separate documents, and an entity is evaluated even if it occurs in only one.
    The disclosure threshold is inclusive. Texts are never truncated.
    """
    annotated = _with_spans(docs, policy)
    return annotated.withColumns(
        {"spans": col("__spans"), "sanitised_text": _sanitised_text()}
    ).drop("__spans")


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the spans reported by `find_disclosures` in each text, preserving all rows and the input columns."""
    return with_text(_with_spans(docs, policy), _sanitised_text()).select(
        *columns(docs.columns)
    )
