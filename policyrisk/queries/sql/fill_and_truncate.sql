-- The whole numbers of the claims matrix.
SELECT * EXCLUDE indicators FROM ${claims_matrix}
