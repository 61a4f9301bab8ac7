"""ledgerlake: a Spark-native pipeline for retail-banking extracts.

Deliveries of eight banking tables are landed (raw), cleaned by declared
rules (bronze), modelled (silver) and published as monthly account profiles
and regional indicators (gold).  Everything runs as Spark DataFrame jobs.
"""
