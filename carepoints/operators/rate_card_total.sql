-- Row count and point sum of the rate card.
SELECT count(*) AS rate_count, coalesce(sum(point), 0) AS total_point FROM p4p_doctor_point
