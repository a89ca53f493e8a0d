-- Doctors with a rated line in the full history whose position tags contain '2'.
SELECT DISTINCT d.code, d.name
FROM doctor d JOIN doctor_position p ON p.id = d.position_id
WHERE d.code IS NOT NULL AND d.name IS NOT NULL AND contains(trim(p.hos_guid), '2')
  AND EXISTS (
      SELECT 1 FROM opitemrece l
      WHERE l.doctor = d.code AND l.vstdate BETWEEN DATE '2023-10-01' AND DATE '2025-09-30'
        AND EXISTS (SELECT 1 FROM p4p_doctor_point r WHERE r.icode = l.icode)
  )
