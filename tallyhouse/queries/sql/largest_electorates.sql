-- uses: turnout_levels
SELECT ano, row_number() OVER (PARTITION BY ano ORDER BY eligible DESC NULLS LAST, sg_uf)::INT AS list_order,
       sg_uf, eligible, turnout, turnout_rate, blank_rate, void_rate
FROM turnout_levels WHERE level = 'state' AND turno = 1 AND cd_cargo = 1
QUALIFY list_order <= 5
