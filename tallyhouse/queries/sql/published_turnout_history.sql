-- uses: turnout_history
SELECT ano, turno, sg_uf, cd_municipio, cd_cargo,
       {'aptos': eligible, 'comparecimento': turnout, 'abstencoes': abstentions, 'brancos': blank, 'nulos': void,
        'pct_comparecimento': printf('%.2f', turnout_rate)::DOUBLE,
        'pct_abstencao': printf('%.2f', abstention_rate)::DOUBLE} AS counts
FROM turnout_history
