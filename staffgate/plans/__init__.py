"""Jobs: each reads the tables of a data folder and composes operators into one plan.

Every job function takes ``(spark, folder)`` and returns a DataFrame. Jobs whose
work is to write (merges, syncs, streams) write under the shared work folder and
return what they wrote, read back from storage.
"""
