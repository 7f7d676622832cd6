"""riskbook: Spark DataFrame operators for market risk, credit screening and equity data.

Every operator takes and returns DataFrames and is keyed by an entity column
(portfolio, firm, ticker or market) so that one call covers many entities at
once.  Subpackages:

- ``functions``: column expressions shared by the operators (parsing, rounding,
  text cleaning, tick ladder, normal distribution constants).
- ``sources``: parsers for landed payload tables, delimited files, upserts.
- ``operators``: market risk, backtests, credit, securities, valuation, ticks.
- ``plans``: whole jobs that chain operators and write their side outputs.
- ``streaming``: the event-time surge-signal stream.
"""

__version__ = "0.1.0"
