-- Distinct (sector, six-digit code) pairs of sectors with at least three members.
WITH p AS (
    SELECT DISTINCT trim(sector) AS sector, right('000000' || trim(code), 6) AS code FROM sector_members
), c AS (
    SELECT sector, count(*) AS member_count FROM p GROUP BY sector
)
SELECT p.sector, p.code, c.member_count FROM p JOIN c USING (sector) WHERE c.member_count >= 3
