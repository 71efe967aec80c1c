"""Whole jobs: each function takes (spark, data_dir, parameters...) and returns a DataFrame.

Modules group jobs by their input: :mod:`behavior` (decoded message-log
events), :mod:`log_ops` (offsets, archive health, consumer groups),
:mod:`lateness` (watermarks, allowed lateness, side outputs), :mod:`tuples`
(the keyed tuple feeds: joins, co-groups, count windows, triggers),
:mod:`text` (tokenizing and word counts) and :mod:`callbacks` (user-supplied
functions run per window, group or partition).
"""
