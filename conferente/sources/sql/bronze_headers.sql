SELECT * FROM nfe_cabecalho
