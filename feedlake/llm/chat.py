"""Format conversations as token-budgeted training windows using only native Spark expressions.

Each turn is rendered as ``<turn>role<text>content</turn>`` followed by a newline. Markers inside a role or text are
escaped with a backslash after the ``<``. Already escaped markers get one more backslash, so escaping is reversible.

A conversation is bucketed into fixed-stride *cells* by cumulative token count, and each turn belongs to the cell in
which it starts. A cell produces one window, or two if its last turn would exceed the budget. No step needs more than
one block or cell of a conversation at a time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from feedlake.llm.columns import text_or_empty

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

# Tokens added to each turn for the role and the three markers.
TURN_OVERHEAD = 4

# Turn numbers per block. Cumulative sums are computed within blocks, then across them. Does not affect results.
BLOCK_TURNS = 4096

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def escape_markers(text: Column) -> Column:
    """Escape each marker in ``text`` by inserting a backslash after its ``<``."""
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape_markers(text: Column) -> Column:
    """Reverse ``escape_markers`` to recover the original text."""
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def estimate_token_count(text: Column) -> Column:
    """Estimate tokens as one per run of up to four ASCII alphanumerics and one per other non-whitespace character."""
    return regexp_count(text, lit(r"[A-Za-z0-9]{1,4}|\S"))


def build_chat_windows(
    turns_df: DataFrame,
    budget: int = 1024,
    max_history_tokens: int = 256,
    tokens: Column | None = None,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Split conversations (rows of ``conv_id``, ``turn``, ``role`` and ``text``) into windows of whole turns.

    Each window repeats the conversation's leading system turn, if any, and as many of the most recent turns as fit
    within ``max_history_tokens``, half the budget left after the system turn, and the overall ``budget``. Every turn
    is new in exactly one window. ``tokens`` is the token count of a row's text and defaults to
    ``estimate_token_count``. Output columns:

    - ``conv_id``, and ``first_turn``: the zero-based position of the window's first new turn;
    - ``text``, with its ``n_tokens`` and ``n_turns``. The first ``n_repeated`` turns come from earlier windows;
    - ``loss_spans``: the zero-based ``start`` and the ``length``, in code points, of each new assistant text;
    - ``over_budget``: true only if a single turn plus the system turn exceeds the budget. Texts are never truncated.

    Null roles and texts are treated as empty, null ids form one conversation, and null turns sort last. Rows with
    duplicate turn numbers are all kept, ordered by role and text. Other columns are ignored.
    """
    token_count = coalesce(
        estimate_token_count(text_or_empty()) if tokens is None else tokens, lit(0)
    )
    block_number = coalesce(floor(col("turn") / block_turns), lit(2**63 - 1))
    prepared_df = turns_df.select(
        struct("conv_id", block_number.alias("number")).alias("block"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
        (greatest(token_count, lit(0)) + TURN_OVERHEAD).cast("long").alias("tokens"),
    )
    system_tokens = coalesce("system.tokens", lit(0))
    capacity = when(system_tokens < budget, budget - system_tokens).otherwise(budget)
    history_budget = least(lit(max_history_tokens), floor(capacity / 2))
    return _render_windows(
        _split_cells_into_windows(
            _group_turns_into_cells(
                _add_turn_positions(prepared_df), capacity, history_budget
            ),
            capacity,
            history_budget,
        ),
        budget,
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Reconstruct and hash each conversation from its windows, to verify that nothing was lost or duplicated.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of all ``n_turns`` turns. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. Digests cannot be computed from partial results, so
    unlike building the windows, this requires a whole conversation to fit in one row.
    """

    def to_transcript(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), TEXT_START)
        return concat(
            unescape_markers(parts[0]), lit("\n"), unescape_markers(parts[1]), lit("\n")
        )

    def extract_loss_text(span: Column) -> Column:
        return unescape_markers(substr("text", span["start"] + 1, span["length"]))

    new_turns = F.filter(
        split("text", TURN_END),
        lambda turn, index: (index >= col("n_repeated")) & (turn != ""),
    )
    parsed_window = struct(
        "first_turn",
        array_join(transform("new_turns", to_transcript), "").alias("turns"),
        array_join(transform("loss_spans", extract_loss_text), "").alias("loss"),
    )
    conversations = windows_df.withColumn("new_turns", new_turns).groupBy("conv_id")
    conversations = conversations.agg(
        sort_array(collect_list(parsed_window)).alias("parts"),
        F.sum(size("new_turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _block_window_spec() -> Window:
    return Window.partitionBy("block").orderBy("turn", "role", "text", "tokens")


def _add_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's index (``place``), the ``system`` turn, and the token offset from its end (``start``)."""
    system_text = when(col("role") == "system", col("text")).alias("text")
    blocks_df = turns_df.select(
        "block", "tokens", struct("turn", "role", system_text, "tokens").alias("first")
    )
    blocks_df = blocks_df.groupBy("block").agg(
        F.sum("tokens").alias("tokens"),
        count("*").alias("turns"),
        F.min("first").alias("first"),
    )
    cumulative_window = Window.partitionBy("block.conv_id").orderBy("block.number")
    first_turn = first("first").over(cumulative_window)
    blocks_df = blocks_df.select(
        "block",
        (F.sum("tokens").over(cumulative_window) - col("tokens")).alias(
            "tokens_before"
        ),
        (F.sum("turns").over(cumulative_window) - col("turns")).alias("turns_before"),
        when(first_turn["role"] == "system", first_turn).alias("system"),
    )
    running_sum = F.sum("tokens").over(
        _block_window_spec().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (
        col("tokens_before")
        + running_sum
        - col("tokens")
        - coalesce("system.tokens", lit(0))
    )
    index = col("turns_before") + row_number().over(_block_window_spec()) - 1
    prev_tokens = lag("tokens").over(_block_window_spec())
    return turns_df.join(blocks_df, "block").withColumns(
        {"start": start, "place": index, "previous_tokens": prev_tokens}
    )


def _group_turns_into_cells(
    turns_df: DataFrame, capacity: Column, history_budget: Column
) -> DataFrame:
    """Return one row per cell with its ``system`` turn and other ``turns``: candidate history, then its own turns."""

    def get_cell_index(start: Column) -> Column:
        # The first cell has no history to repeat, so it also gets the history budget.
        return greatest(
            floor((start - history_budget) / (capacity - history_budget)), lit(0)
        )

    start = col("start")
    # Only one row per cell needs to carry the system turn through the shuffle.
    is_cell_start = isnull("previous_tokens") | (
        get_cell_index(start) != get_cell_index(start - col("previous_tokens"))
    )
    cells_df = turns_df.withColumn(
        "cell",
        explode(
            sequence(get_cell_index(start), get_cell_index(start + history_budget))
        ),
    )
    is_own = col("cell") == get_cell_index(start)
    turn = struct("start", "place", "tokens", "role", "text", is_own.alias("is_own"))
    cells_df = cells_df.select(
        "block.conv_id",
        "cell",
        turn.alias("turn"),
        when(is_cell_start, col("system")).alias("system"),
    )
    cells_df = cells_df.groupBy("conv_id", "cell").agg(
        sort_array(collect_list(when(col("turn.start") >= 0, col("turn")))).alias(
            "turns"
        ),
        F.max("system").alias("system"),
        bool_or("turn.is_own").alias("has_own"),
    )
    return cells_df.filter("has_own")


def _split_cells_into_windows(
    cells_df: DataFrame, capacity: Column, history_budget: Column
) -> DataFrame:
    """Return one row per window with its ``turns``, each carrying an ``is_new`` flag."""

    def build_span(start: Column, end: Column) -> Column:
        return struct(
            zeroifnull(start).alias("new_from"), zeroifnull(end).alias("new_to")
        )

    def format_turn(turn: Column, index: Column, is_new: Column) -> Column:
        header = concat(lit(TURN_START), escape_markers(turn["role"]), lit(TEXT_START))
        is_target = is_new & (turn["role"] == "assistant")
        fields = {
            "head": header,
            "body": escape_markers(turn["text"]),
            "is_new": is_new,
            "is_target": is_target,
        }
        fields |= {"place": index.cast("long"), "tokens": turn["tokens"]}
        return struct(*(value.alias(name) for name, value in fields.items()))

    cell_start = get(F.filter("turns", lambda turn: turn["is_own"]), 0)["start"]
    last_turn = try_element_at("turns", lit(-1))
    cell_end = last_turn["start"] + last_turn["tokens"]
    split_spans = array(
        build_span(cell_start, last_turn["start"]),
        build_span(last_turn["start"], cell_end),
    )
    spans = when(
        (cell_end - cell_start > capacity) & (last_turn["start"] > cell_start),
        split_spans,
    ).otherwise(array(build_span(cell_start, cell_end)))

    new_from = col("new_from")
    new_to = col("new_to")
    window_start = least(
        new_from, greatest(new_from - history_budget, new_to - capacity)
    )
    window_turns = F.filter(
        "turns", lambda turn: (turn["start"] >= window_start) & (turn["start"] < new_to)
    )
    turns = transform(
        window_turns,
        lambda turn: format_turn(turn, turn["place"], turn["start"] >= new_from),
    )
    system_turn = format_turn(col("system"), lit(0), new_from == 0)
    system_prefix = when(isnotnull("system"), array(system_turn)).otherwise(array())
    return cells_df.select("*", inline(spans)).select(
        "conv_id", concat(system_prefix, turns).alias("turns")
    )


def _render_windows(windows_df: DataFrame, budget: int) -> DataFrame:
    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        length = F.length(turn["body"])
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["is_target"], appended_spans).otherwise(acc["spans"])
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    initial_acc = struct(lit(0), array()).cast(
        "struct<chars int, spans array<struct<start int, length int>>>"
    )
    n_tokens = aggregate(
        "turns.tokens", lit(0).cast("long"), lambda total, tokens: total + tokens
    )
    n_repeated = (array_position("turns.is_new", True) - 1).cast("int")
    rendered_turns = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    return windows_df.select(
        "conv_id",
        get("turns.place", n_repeated).alias("first_turn"),
        array_join(rendered_turns, "").alias("text"),
        n_tokens.alias("n_tokens"),
        size("turns").alias("n_turns"),
        n_repeated.alias("n_repeated"),
        aggregate("turns", initial_acc, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
        (n_tokens > budget).alias("over_budget"),
    )
