SELECT * FROM nfe_itens
