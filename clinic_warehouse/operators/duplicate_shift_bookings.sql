-- Shifts booked more than once for one doctor, clinic, shift and day.
SELECT DoctorID, ClinicID, ShiftID, CAST(ShiftDate AS DATE) AS shift_day, CAST(count(*) AS BIGINT) AS bookings,
       list(DoctorsShiftID ORDER BY DoctorsShiftID) AS ids
FROM doctor_shifts
GROUP BY DoctorID, ClinicID, ShiftID, CAST(ShiftDate AS DATE)
HAVING count(*) >= 2
