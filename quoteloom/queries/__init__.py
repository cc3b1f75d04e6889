"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a directory of input tables (see :class:`quoteloom.sources.market_data.MarketData`).
Jobs that write data run against a new warehouse in the shared scratch directory and return their
output. Streaming jobs consume a replay of the archived messages.
"""
