-- Payment-form label of each current document header.
SELECT enterprise, poliza_ptr_id AS id_admin,
  CASE WHEN metodo_pago IS NULL OR metodo_pago = '' OR metodo_pago = '99' THEN '99 Por definir'
       WHEN metodo_pago = '01' THEN '01 Efectivo'
       WHEN metodo_pago = '02' THEN '02 Cheque nominativo'
       WHEN metodo_pago = '03' THEN '03 Transferencia electrónica de fondos'
       WHEN metodo_pago = '04' THEN '04 Tarjeta de crédito'
       WHEN metodo_pago = '05' THEN '05 Monedero electrónico'
       WHEN metodo_pago = '06' THEN '06 Dinero electrónico'
       WHEN metodo_pago = '08' THEN '08 Vales de despensa'
       WHEN metodo_pago = '12' THEN '12 Dación en pago'
       WHEN metodo_pago = '13' THEN '13 Pago por subrogación'
       WHEN metodo_pago = '14' THEN '14 Pago por consignación'
       WHEN metodo_pago = '15' THEN '15 Condonación'
       WHEN metodo_pago = '17' THEN '17 Compensación'
       WHEN metodo_pago = '23' THEN '23 Novación'
       WHEN metodo_pago = '24' THEN '24 Confusión'
       WHEN metodo_pago = '25' THEN '25 Remisión de deuda'
       WHEN metodo_pago = '26' THEN '26 Prescripción o caducidad'
       WHEN metodo_pago = '27' THEN '27 A satisfacción del acreedor'
       WHEN metodo_pago = '28' THEN '28 Tarjeta de débito'
       WHEN metodo_pago = '29' THEN '29 Tarjeta de servicio'
       WHEN metodo_pago = '30' THEN '30 Aplicación de anticipos'
       WHEN metodo_pago = '31' THEN '31 Intermediario pagos'
  END AS payment_method
FROM cur_mov
