-- with _allocation
-- Allocation of the plan's TV subscriber additions by network share, per group and month.
SELECT * FROM _allocation
