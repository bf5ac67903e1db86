"""The two labellings of demand states.

States are numbered ``0..n``.  The *observation label* names the state of an
observed month: the letter Z repeated ``i div 26`` times, then the letter
``A + i mod 26`` (``A..Z, ZA..ZZ, ZZA..``).  Text order of observation labels
equals index order.

The *list label* is the second labelling that the compatible arithmetic uses
for its priors: the letter ``A + i mod 26`` repeated ``i div 26 + 1`` times
(``A..Z, AA, BB.., ZZ, AAA..``).  The two agree only when ``i < 26`` or
``i mod 26 = 25``; otherwise a state has two different names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _letter(index: Column) -> Column:
    return F.chr(F.lit(65) + F.pmod(index, F.lit(26)))


def observation_label(index: Column) -> Column:
    """Observation label of a state index (index 26 is ``ZA``, 120 is ``ZZZZQ``)."""
    return F.concat(F.repeat(F.lit("Z"), (index / 26).cast("int")), _letter(index))


def list_label(index: Column) -> Column:
    """List label of a state index (index 26 is ``AA``, 120 is ``QQQQQ``)."""
    return F.repeat(_letter(index), (index / 26).cast("int") + 1)


def labels_agree(index: Column) -> Column:
    """True when a state's observation and list labels are the same text."""
    return (index < 26) | (F.pmod(index, F.lit(26)) == 25)


def list_labels_at_most(top: Column, stock_index: Column) -> Column:
    """How many list labels of states ``0..top`` are at most, in binary text
    order, the observation label of ``stock_index`` (itself in ``0..top``).

    Let ``q = s div 26`` and ``r = s mod 26``, so the bound is ``Z^q`` followed
    by letter ``r``.  A list label is a letter ``c`` repeated ``k`` times.

    * ``q = 0``: the bound is one letter; every label with ``c < r`` passes,
      and so does the single letter ``r`` itself (``k = 1``).
    * ``q > 0``: the bound starts with Z, so every label whose letter is not Z
      passes; a run of ``k`` Zs passes when ``k <= q``, or ``k = q + 1`` when
      the bound is itself ``Z^(q+1)`` (``r = 25``).

    Counting indices ``i`` in ``0..top`` with ``i mod 26 < r`` gives
    ``((top + 1) div 26) * r + least((top + 1) mod 26, r)``.
    """
    size = top + 1
    q = (stock_index / 26).cast("long")
    r = F.pmod(stock_index, F.lit(26))

    def below(letter: Column) -> Column:
        return (size / 26).cast("long") * letter + F.least(F.pmod(size, F.lit(26)), letter)

    z_runs = F.least(q + F.when(r == 25, 1).otherwise(0), (size / 26).cast("long"))
    return F.when(q == 0, below(r) + 1).otherwise(below(F.lit(25)) + z_runs)
