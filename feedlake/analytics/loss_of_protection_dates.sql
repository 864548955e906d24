SELECT *, coalesce(protected_until >= DATE '2026-01-01', false) AS is_protected FROM protection
