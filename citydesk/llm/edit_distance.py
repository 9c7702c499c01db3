"""Bounded edit distance as a column expression, using bit vectors over a diagonal band.

This is the banded form of Myers' algorithm (Hyyrö, "A bit-vector algorithm for computing
Levenshtein and Damerau edit distances", 2003). The longer line indexes the rows of the distance
matrix and the shorter its columns. In column j, bit k of the band represents row
j + k - `main_diagonal`. `rises` and `falls` are the vertical delta vectors (VP and VN), marking the
rows that are one more or one less than the row above. The band uses as many machine words as the
bound requires.

Lines are encoded as UTF-32 for constant-time indexing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The sum of two words of this size does not overflow.
_WORD_BITS = 62

# The band starts at no more than this many edits and doubles, so cost scales with actual distance.
FIRST_BAND_EDITS = _WORD_BITS - 1

# Columns are processed in runs of this length. Between runs, equal text is skipped in these steps.
_RUN_COLUMNS = 6
_SKIP_SIZES = "array(128, 64, 32, 16, 8, 4, 2, 1)"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def _slice_code_points(line: str, start: str, n_chars: str | int) -> str:
    return f"substring({line}, 4 * ({start}) + 1, 4 * ({n_chars}))"


def _decode_substring(line: str, start: str, n_chars: str | int) -> str:
    """Build SQL to decode a UTF-32 slice, prepending a BOM because the decoder strips one."""
    return f"decode(concat(X'0000FEFF', {_slice_code_points(line, start, n_chars)}), 'UTF-32')"


def _matches(text: str, char: str) -> str:
    """Build SQL for a bitmask of the positions of `char` in `text`, plus one bit past the end."""
    gaps = f"reverse(split(replace({text}, {char}, chr(10)), chr(10)))"
    return f"aggregate({gaps}, 0L, (bits, gap) -> shiftleft(shiftleft(bits, 1) | 1L, length(gap)))"


def _v_shaped_column(n_decreasing: str) -> str:
    """Build SQL for the words of a column that decreases for `n_decreasing` rows, then increases."""
    negative_deltas = (
        f"(shiftleft(1L, least(greatest({n_decreasing} - top, 0), band.n_bits)) - 1)"
    )
    word = f"struct(band.ones ^ {negative_deltas} AS rises, {negative_deltas} AS falls)"
    return f"transform(band.tops, top -> {word})"


def _next_column() -> str:
    """Build SQL that advances the state `now` by the matrix column for `char`.

    `texts` holds each word's row characters for the current run. The distance on the final diagonal
    increases by one unless its bit is set in `unchanged`, the diagonal zero vector (D0). The band
    may extend past the line, because out-of-range matches do not affect the distance.
    """
    row_chars = "substring(texts[size(done)], now.at - start + 1, band.n_bits)"
    carry = "done[size(done) - 1] & now.words[size(done) - 1].rises"
    diagonal_zero = _let(
        "same",
        f"{_matches(row_chars, 'char')} | if(size(done) = 0, 0L, shiftright({carry}, band.n_bits - 1))",
        "((((same & word.rises) + word.rises) ^ word.rises) | same | word.falls) & band.ones",
    )
    horizontal_positive = "(word.falls | ~(unchanged[no] | word.rises))"
    updated_word = _let(
        "below",
        "shiftright(unchanged[no], 1)"
        " | coalesce(shiftleft(get(unchanged, no + 1) & 1L, band.n_bits - 1), 0L)",
        f"""struct((unchanged[no] & word.rises) | (band.ones & ~(below | {horizontal_positive})) AS rises,
                   below & {horizontal_positive} AS falls)""",
    )
    return f"""aggregate(
        now.words, CAST(array() AS array<bigint>),
        (done, word) -> concat(done, array({diagonal_zero})),
        unchanged -> struct(
            now.at + 1 AS at,
            now.distance + 1 - getbit(unchanged[band.last_word], band.last_bit) AS distance,
            transform(now.words, (word, no) -> {updated_word}) AS words))"""


def _next_run() -> str:
    """Build SQL that advances `state` by one run of columns.

    A V-shaped column does not change while the characters on its minimum diagonal match, so the run
    skips ahead to the first mismatch. Near-duplicates thus only compute columns around their edits.
    """
    row_slice = _slice_code_points("band.rows", "at + low", "leap")
    column_slice = _slice_code_points("pair.columns", "at", "leap")
    start = _let(
        "low",
        "aggregate(state.words, 0, (n_falls, word) -> n_falls + bit_count(word.falls))",
        f"""if(state.words = {_v_shaped_column("low")},
               aggregate({_SKIP_SIZES}, state.at, (at, leap) -> if({row_slice} = {column_slice}, at + leap, at)),
               state.at)""",
    )
    row_chars = _decode_substring(
        "band.rows", "start + top", f"band.n_bits + {_RUN_COLUMNS}"
    )
    run = f"""aggregate(
        array_remove(split({_decode_substring("pair.columns", "start", _RUN_COLUMNS)}, ''), ''),
        struct(start AS at, state.distance AS distance, state.words AS words),
        (now, char) -> {_next_column()})"""
    return _let(
        "start", start, _let("texts", f"transform(band.tops, top -> {row_chars})", run)
    )


def _within_band() -> str:
    """Build SQL that checks whether `pair` is within `edits`, stopping once the result is known.

    Any offset beyond the length difference takes as many edits to undo, so the band only needs to
    extend halfway from that difference to the bound.
    """
    main_diagonal = "int((edits - pair.surplus) div 2)"
    n_words = f"(edits div {_WORD_BITS} + 1)"
    n_bits = f"int(edits div {n_words} + 1)"
    final_diagonal = f"({main_diagonal} + pair.surplus)"
    band = f"""struct(
        concat(encode(space({main_diagonal}), 'UTF-32'), pair.rows) AS rows,
        {n_bits} AS n_bits, shiftleft(1L, {n_bits}) - 1 AS ones,
        sequence(0, edits, {n_bits}) AS tops,
        int({final_diagonal} div {n_bits}) AS last_word, {final_diagonal} % {n_bits} AS last_bit)"""
    is_undecided = (
        "state.distance <= edits AND state.distance + pair.n_columns - state.at > edits"
    )
    runs = f"""aggregate(
        sequence(0, pair.n_columns, {_RUN_COLUMNS}),
        struct(0 AS at, pair.surplus AS distance, {_v_shaped_column(main_diagonal)} AS words),
        (state, unused) -> if({is_undecided}, {_next_run()}, state),
        state -> state.distance <= edits)"""
    return f"if(pair.surplus > edits, false, {_let('band', band, runs)})"


def within_edits(left: str, right: str, max_distance: str) -> Column:
    """Check whether the edit distance between `left` and `right` is at most `max_distance`.

    All three arguments are SQL expressions. An edit inserts, deletes or substitutes one code point.
    Neither string may contain a line feed.
    """
    is_left_longer = f"length({left}) >= length({right})"
    pair = f"""struct(
        encode(if({is_left_longer}, {left}, {right}), 'UTF-32') AS rows,
        encode(if({is_left_longer}, {right}, {left}), 'UTF-32') AS columns,
        least(length({left}), length({right})) AS n_columns,
        abs(length({left}) - length({right})) AS surplus,
        int({max_distance}) AS bound)"""
    edits = f"int(least(shiftleft({FIRST_BAND_EDITS}L, n_doublings), pair.bound))"
    band_ratio = f"(pair.bound - 1) div {FIRST_BAND_EDITS}"
    within_any_band = f"""exists(
        sequence(0, if({band_ratio} > 0, length(bin({band_ratio})), 0)),
        n_doublings -> {_let("edits", edits, _within_band())})"""
    return expr(_let("pair", pair, within_any_band))
