-- The whole numbers $1 over $2, rounded half away from zero to one part in $3.
sign($1) * ((2 * abs($1)::HUGEINT * $3 + ($2)) // nullif(2 * ($2), 0)) / $3
