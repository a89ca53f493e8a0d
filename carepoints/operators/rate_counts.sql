-- Rate rows with an item code per rate-card income.
SELECT r.income, max(i.name) AS income_name, count(r.icode) AS rate_count
FROM p4p_doctor_point r LEFT JOIN income i ON i.income = r.income
WHERE r.income IS NOT NULL GROUP BY r.income
