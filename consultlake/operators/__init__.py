"""DataFrame operators: standardisation, consolidation, run selection, guards, history and audits."""
