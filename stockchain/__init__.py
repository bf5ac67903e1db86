"""Monthly stock-coverage analytics on Spark.

The library turns outbound stock movements into gap-filled monthly demand
series, bins each item's demand into states, fits an add-one smoothed Markov
chain per item and reports how likely the stock on hand is to cover next
month's demand.  Change-capture messages feed the movement history, in batch
or with Structured Streaming.

Every step is a ``DataFrame -> DataFrame`` function built from native Spark
expressions; reading and writing stay at the edges (``sources``,
``streaming``).
"""

from stockchain.config import ModelConfig

__all__ = ["ModelConfig"]
