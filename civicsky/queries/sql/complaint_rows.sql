-- The raw complaints that staging starts from. Other results may stand in for this one.
SELECT * FROM raw_complaints
