"""Jobs of ``(spark, data_dir)``: read the stored tables of a data folder and run operators.

Read-only queries return a lazy, ordered DataFrame.  Jobs with durable steps
(publishing marts, appending postings, flagging) perform them when called and
return the result read back from storage.
"""
