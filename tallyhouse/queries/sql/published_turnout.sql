-- uses: turnout_levels
SELECT level, ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo,
       {'aptos': eligible, 'comparecimento': turnout, 'abstencoes': abstentions, 'brancos': blank, 'nulos': void,
        'pct_comparecimento': printf('%.2f', turnout_rate)::DOUBLE,
        'pct_abstencao': printf('%.2f', abstention_rate)::DOUBLE,
        'pct_brancos': printf('%.2f', blank_rate)::DOUBLE,
        'pct_nulos': printf('%.2f', void_rate)::DOUBLE} AS comparecimento
FROM turnout_levels
