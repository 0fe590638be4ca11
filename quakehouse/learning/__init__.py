"""Models trained on the earthquake catalog.

Training aggregates all rows in Spark into statistics of bounded size, and prediction uses column
expressions or joins, so neither step needs sampling or row-by-row processing in Python.
"""
