"""Format conversations as one training example per assistant reply, and parse those examples back into turns.

A turn is serialized as `<|im_start|>role\\ntext<|im_end|>\\n`. Within the text, `<|` is escaped by inserting a
backslash between its two characters, as are `<\\|`, `<\\\\|` and so on. Text therefore cannot inject a turn delimiter,
and removing one backslash restores the original. Roles are percent-encoded for the same reason.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.frames import sanitized_text
from cartilha.operators.columns import column

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

REPLIES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape any sequence that could be mistaken for a control token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(example: Column) -> Column:
    """Parse an example's text into an array of turns, each with its original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(example, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_text(example: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substr(example, loss_start + 1, loss_end - loss_start))


def _build_transcripts(
    turns: DataFrame, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's full `transcript`, with the end and loss offsets of its examples in `cuts`."""
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Render turns after the shuffle so that it carries only one copy of each text.
    is_last = F.lead("role").over(turn_window).isNull()
    numbered = turns.withColumns(
        {"n_turns": F.row_number().over(turn_window), "is_last": is_last}
    )
    rendered = numbered.withColumn(
        "piece", F.concat(header, escape(F.col("text")), F.lit(TURN_END))
    )
    with_offsets = rendered.withColumn(
        "end", F.sum(F.length("piece")).over(cumulative_window).cast("int")
    )

    is_reply = F.col("role") == reply_role
    end = F.col("end")
    loss_start = F.when(is_reply, end - F.length("piece") + F.length(header)).otherwise(
        end
    )
    loss_end = F.when(is_reply, end - len(TURN_END)).otherwise(end)
    offsets = F.struct(
        "n_turns", "end", loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.array_sort(F.collect_list(F.struct("n_turns", "piece")))["piece"], ""
        ).alias("transcript"),
        F.array_sort(
            F.collect_list(
                F.when(is_reply | (F.col("is_last") & keep_unanswered), offsets)
            )
        ).alias("cuts"),
    )


def expand_replies(
    turns: DataFrame,
    *,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one example per reply, with columns `conv_id`, `n_turns`, `text`, `loss_start` and `loss_end`.

    `text` holds all turns up to and including the reply, and the loss span covers only that reply's text. With
    `keep_unanswered`, a conversation that does not end in a reply gets a final example with all its turns and an
    empty loss span.

    Every row counts as a turn, including duplicates. Turns are ordered by number (nulls last), then by role and text.
    A null role or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored.

    Each conversation is assembled once into a single value, as its last example requires, so it cannot exceed 2 GB.
    Output size is quadratic in conversation length, so long conversations are split across multiple tasks.
    """
    sanitized = turns.select(
        column(id_col),
        column(turn_col),
        sanitized_text(role_col),
        sanitized_text(text_col),
    )
    transcripts = _build_transcripts(
        sanitized.toDF("conv_id", "turn", "role", "text"), reply_role, keep_unanswered
    )

    is_long = F.size("cuts") > REPLIES_PER_TASK
    chunk_start = F.explode(
        F.sequence(F.lit(1), F.size("cuts"), F.lit(REPLIES_PER_TASK))
    )
    repartitioned = (
        transcripts.where(is_long)
        .withColumn("first", chunk_start)
        .repartition("conv_id", "first")
    )
    chunks = repartitioned.withColumn(
        "cuts", F.slice("cuts", "first", REPLIES_PER_TASK)
    ).drop("first")
    examples = (
        transcripts.where(~is_long)
        .union(chunks)
        .select("conv_id", "transcript", F.inline("cuts"))
    )
    return examples.select(
        "conv_id",
        "n_turns",
        F.left("transcript", "end").alias("text"),
        "loss_start",
        "loss_end",
    )


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Summarize each conversation's examples using only what a trainer sees: the text and the loss offsets.

    `n_turns` and `turns_sha256` (over role, line feed, text, line feed per turn) come from the longest example.
    `loss_chars` and `loss_sha256` cover all loss text in order. `formatted_chars` is the total length of all
    `n_examples` examples.
    """
    turns = F.col("turns")
    plain_text = F.array_join(
        F.transform(
            turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
        ),
        "",
    )
    parsed = examples.withColumn("turns", parse_turns(F.col("text"))).select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(plain_text, 256).alias("turns_sha256"),
        extract_loss_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias(
            "trained"
        ),
        F.length("text").alias("chars"),
    )
    loss_text = F.array_join(
        F.array_sort(F.collect_list(F.struct("n_turns", "trained")))["trained"], ""
    )
    return parsed.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max_by("turns_sha256", "n_turns").alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
