"""cosim: similarity discovery on co-occurrence data with Spark DataFrames.

Objects (words, parts, suppliers, event types, ...) are scored as similar when
they occur in the same contexts.  The flow is

    pair counts -> correlation graph -> pruned graph -> pair scores
                -> connected clusters -> node / link export

and every step is a DataFrame transformation planned by Catalyst.
"""

__version__ = "0.1.0"
