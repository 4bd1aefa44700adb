-- Lateral: unscaled transverse Mercator metres on GRS80 for lon, lat and meridian, by Redfearn's series.
SELECT
    nu * w * (1 + w ^ 2 / 6 * (psi - t2)
        + w ^ 4 / 120 * (4 * psi ^ 3 * (1 - 6 * t2) + psi ^ 2 * (1 + 8 * t2) - 2 * psi * t2 + t2 ^ 2)
        + w ^ 6 / 5040 * (61 - 479 * t2 + 179 * t2 ^ 2 - t2 ^ 3)) AS east,
    arc + nu * tan(phi) * (w ^ 2 / 2 + w ^ 4 / 24 * (4 * psi ^ 2 + psi - t2)
        + w ^ 6 / 720 * (8 * psi ^ 4 * (11 - 24 * t2) - 28 * psi ^ 3 * (1 - 6 * t2) + psi ^ 2 * (1 - 32 * t2)
            - 2 * psi * t2 + t2 ^ 2)
        + w ^ 8 / 40320 * (1385 - 3111 * t2 + 543 * t2 ^ 2 - t2 ^ 3)) AS north
FROM (
    SELECT phi, w, tan(phi) ^ 2 AS t2,
        6378137 / sqrt(1 - e2 * sin(phi) ^ 2) AS nu,
        (1 - e2 * sin(phi) ^ 2) / (1 - e2) AS psi,
        6378137 / (1 + n) * ((1 + n ^ 2 / 4 + n ^ 4 / 64) * phi - 1.5 * (n - n ^ 3 / 8) * sin(2 * phi)
            + 15 / 16 * (n ^ 2 - n ^ 4 / 4) * sin(4 * phi) - 35 / 48 * n ^ 3 * sin(6 * phi)
            + 315 / 512 * n ^ 4 * sin(8 * phi)) AS arc
    FROM (
        SELECT radians(lat) AS phi, radians(lon - meridian) * cos(radians(lat)) AS w,
            1 / (2 * 298.257222101::DOUBLE - 1) AS n, 4 * n / (1 + n) ^ 2 AS e2
    )
)
