"""Builders for the JSON documents in a release.

Each module's `build` returns a document's content in two forms: queryable rows and fragments to write.
Percentages are rounded here, never upstream. Candidate ids are omitted from all documents because some
of them happen to pass the tax-id checksum.

The module docstrings refer to these shared schemas::

    CANDIDATE  {numero, nome, partido, federacao, votos, pct, situacao, posicao}
    COUNTS     {aptos, comparecimento, abstencoes, brancos, nulos}
    TURNOUT    COUNTS + {pct_comparecimento, pct_abstencao}, and {pct_brancos, pct_nulos} from zone totals
"""
