-- uses: flagged_spans
SELECT * FROM flagged_spans WHERE bad_start OR bad_end OR overlapping
