SELECT metric, value::DOUBLE AS value FROM exact_basic_kpis
